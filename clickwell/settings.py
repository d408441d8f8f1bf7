"""Defaults shared by the jobs: rules, funnel stages, windows and delays.

Every job takes these as keyword arguments; the values here are the ones the
retail service runs with.
"""

from __future__ import annotations

# Event types a clean event may carry, in funnel order.
EVENT_TYPES = ("view", "addtocart", "transaction")

# Funnel stage number and display label of each event type.
FUNNEL_STAGES = {
    "view": (1, "1. View"),
    "addtocart": (2, "2. Add to Cart"),
    "transaction": (3, "3. Transaction"),
}

# Named validation rules on shopper events (SQL predicates over typed columns).
EVENT_RULES = {
    "valid_visitor_and_item": "visitorid IS NOT NULL AND itemid IS NOT NULL",
    "valid_event_type": "event IN ('view', 'addtocart', 'transaction')",
}

# Named validation rules on item-property change lines.
PROPERTY_RULES = {
    "valid_itemid": "itemid IS NOT NULL",
    "valid_property": "property IS NOT NULL",
    "valid_timestamp": "timestamp IS NOT NULL",
}

# Named validation rule on category tree lines.
CATEGORY_RULES = {
    "valid_category": "categoryid IS NOT NULL",
}

# Key of a clean event: copies with equal keys are one event.
EVENT_KEY = ("visitorid", "itemid", "event", "event_time")

# Watermark delays and window sizes of the streaming jobs.
DEDUP_DELAY = "10 minutes"
ITEM_WINDOW = "5 minutes"
ITEM_DELAY = "15 minutes"
TRAFFIC_WINDOW = "5 minutes"
TRAFFIC_DELAY = "10 minutes"

# Inactivity gap that ends a visitor session.
SESSION_GAP_SECONDS = 30 * 60

# UTC hour of the daily refresh (06:00 in Seoul).
REFRESH_HOUR = 21
