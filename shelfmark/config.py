"""Business constants and defaults shared by the jobs.

Values here are the defaults of the pricing rules; every job takes them as
keyword arguments so a run can override them.
"""

from __future__ import annotations

import datetime as _dt

# Default "business now" of a reproducible run: the last order load of the
# extracts.  Production runs pass the real clock time as ``as_of``.
DEFAULT_AS_OF = _dt.datetime(2026, 6, 30, 15, 0, 0)

# Order statuses.
STATUS_DELIVERED = 6
STATUS_RETURNED = 9
CANCELLED_STATUSES = (7, 12)
# An order whose latest status is not one of these is still open.
CLOSED_STATUSES = (6, 9, 12)

# Channels whose sales count as demand (compared trimmed and lower-cased).
DEMAND_CHANNELS = ("retailer", "telesales")

# Lookbacks in days.
SALES_LOOKBACK_DAYS = 240
FEATURE_LOOKBACK_DAYS = 120

# Action-log sources.
SOURCE_DAILY = "daily"
SOURCE_PERIODIC = "periodic"
SOURCE_HOURLY = "hourly"
SOURCE_MANUAL = "manual"

# Publishing limits.
PRICE_BATCH_ROWS = 4000
CART_MIN, CART_MAX, CART_REJECT_ABOVE = 2, 300, 150

# Days-on-hand sentinel when a stocked SKU row has no selling rate.
DOH_NO_RATE = 999.0

# Default target margin when no target row applies.
DEFAULT_TARGET_MARGIN = 0.10
