"""Jobs over whole corpora: each takes (spark, data_dir) and returns a DataFrame.

They apply the operators of this package with production settings and reduce their texts
and token ids to digests, so that two runs can be compared without keeping the outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, chat, merkle, packing, personal_data, phrases, quality_model, quality_rules, sharding, simhash, spelling, token_counts, token_files
from clickpath.llm.storage import shared_path, stored
from clickpath.llm.word_ids import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 16
QUALITY_THRESHOLD = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its ids' checksum."""
    pieces = packing.pack_documents(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document's place and checksum, read back."""
    path = shared_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file(WORD_TOKENIZER))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and the place in it of every document, after a uniform shuffle."""
    shards = sharding.shuffle_into_shards(documents(spark, data_dir).select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    return shards.select("doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """Whether a document's label is kept back to measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_classifier(spark: SparkSession, data_dir: str) -> quality_model.RuleEnsemble:
    """The classifier fitted on the labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return quality_model.fit_on_labels(documents(spark, data_dir), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the decision taken on it."""
    model = quality_classifier(spark, data_dir)
    scored = documents(spark, data_dir).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts of words, symbols and repetitions, and whether the rules keep it."""
    counted = documents(spark, data_dir).select("doc_id", "text", quality_rules.base_counts(F.col("text")).alias("counts"))
    rules = quality_rules.content_rules(F.col("text"), F.col("counts"))
    order = quality_rules.order_by_benefit(counted.select("text", "counts"), rules)
    failed = counted.withColumn("base_failed", quality_rules.breaks_base(F.col("counts")))
    kept = F.when(F.col("base_failed"), False).otherwise(quality_rules.first_broken_rule(rules, order).isNull())
    return failed.select("doc_id", "counts.*", "base_failed", kept.alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near-duplicates."""
    return simhash.near_duplicate_groups(documents(spark, data_dir))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of token ids, with digests of the ids and of the text decoded from them."""
    decoded = bpe.encode_and_decode(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they and the next documents are.

    `docs` has doc_id, text, edited_text and next_text.
    """
    digests = docs.withColumns({"n_chars": F.char_length(F.coalesce("text", F.lit(""))).cast("long"), "edited_sha256": F.sha2("edited_text", 256)})
    marked = phrases.fingerprint_columns(
        digests.select("doc_id", "n_chars", "edited_sha256", "text", "edited_text", "next_text"), {"fingerprint": "text", "edited_fingerprint": "edited_text", "next_fingerprint": "next_text"}
    )
    like = lambda other: phrases.likeness(F.col("fingerprint"), F.col(other))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", like("edited_fingerprint").alias("near_edited"), like("next_fingerprint").alias("near_next")
    )


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Tokens of documents before and after their edits. `docs` has doc_id, text and edits."""
    counts = token_counts.token_counts(docs, tokenizer_file(BYTE_TOKENIZER))
    return counts.select("doc_id", "n_tokens", "edited_tokens", "encoded_chars", F.sha2("edited_text", 256).alias("edited_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and reduce each to digests."""
    path = tokenizer_file(BYTE_TOKENIZER)
    stream, ends = chat.format_conversations(turns, path)
    read = chat.read_conversations(stored(stream, "chat-stream"), ends, path)
    texts = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(texts, 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def verified_manifest(docs: DataFrame) -> DataFrame:
    """The Merkle manifest of documents, and whether the text that arrived for each still belongs to it.

    `docs` has the columns of documents and received_text.
    """
    digest = lambda text: merkle.row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)])
    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest("received_text").alias("received"))
    proved = merkle.manifest(leaves, keep=("received",)).withColumn("folded_root", merkle.fold(F.col("received"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how many e-mail, IP, card and phone numbers it has."""
    found = personal_data.personal_data(documents(spark, data_dir))
    patterned = ["email", "ip", "card", "phone"]
    of = lambda kind: F.filter("spans", lambda span: span["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")
    base = F.filter("spans", lambda span: span["kind"].isin(*patterned))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in patterned]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts, with its near words counted and the usual form of rare variants."""
    return spelling.usual_forms(spelling.word_counts(docs))
