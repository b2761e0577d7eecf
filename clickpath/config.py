"""Fixed vocabulary of the store's analytics export and of the standard analysis.

Every job takes these as defaults; callers may pass their own values instead.
"""

from __future__ import annotations

# Analysis period: export days (yyyyMMdd, store-local) kept by the session build, both ends inclusive.
PERIOD_START = "20201101"
PERIOD_END = "20210131"

# The store's local time zone is a fixed UTC-8 offset.
LOCAL_UTC_OFFSET_HOURS = -8

# Event parameter that carries the session id (session start, epoch seconds).
SESSION_ID_KEY = "ga_session_id"

# Defaults applied when a traffic field or the revenue is missing.
DEFAULT_SOURCE = "(direct)"
DEFAULT_MEDIUM = "(none)"
DEFAULT_CAMPAIGN = "(not set)"
DEFAULT_REVENUE = 0.0

# Ordered purchase funnel: (stage_order, stage_name, event_name).
PURCHASE_FUNNEL = (
    (1, "Product view", "view_item"),
    (2, "Add to cart", "add_to_cart"),
    (3, "Begin checkout", "begin_checkout"),
    (4, "Purchase", "purchase"),
)
STAGE_EVENTS = tuple(event for _, _, event in PURCHASE_FUNNEL)
STAGE_NAMES = tuple(name for _, name, _ in PURCHASE_FUNNEL)

# Columns of the funnel table holding each stage's matched time, in stage order.
STAGE_TIME_COLUMNS = (
    "view_item_timestamp",
    "add_to_cart_timestamp",
    "begin_checkout_timestamp",
    "purchase_timestamp",
)

# Presence flags of the sessions table: (flag column, event name).
PRESENCE_FLAGS = (
    ("viewed_item", "view_item"),
    ("added_to_cart", "add_to_cart"),
    ("began_checkout", "begin_checkout"),
    ("added_shipping_info", "add_shipping_info"),
    ("added_payment_info", "add_payment_info"),
    ("purchased", "purchase"),
)

# Device levels the analysis recognises.
DEVICE_LEVELS = ("desktop", "mobile", "tablet")
UNKNOWN_DEVICE = "unknown"

# Segment types of the segment summary.
DEVICE_SEGMENT = "Device category"
SOURCE_SEGMENT = "First-user source / medium"
MIN_SEGMENT_SESSIONS = 500

# Traffic label of obfuscated first-user traffic.
OBFUSCATED_LABEL = "(data deleted) / (data deleted)"

# Traffic groups of the purchase model, matched on the exact source / medium label.
TRAFFIC_GROUPS = (
    ("(direct) / (none)", "Direct"),
    ("seekr / organic", "Search organic"),
    ("seekr / cpc", "Search paid"),
    ("store.example / referral", "Store referral"),
)
OTHER_TRAFFIC_GROUP = "Other identified"

# Wilson interval critical value (95%).
WILSON_Z = 1.96
# Two-sided 95% normal quantile used for odds-ratio intervals.
NORMAL_Z_975 = 1.959964

FDR_ALPHA = 0.05
