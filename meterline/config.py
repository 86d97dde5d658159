"""Constants that fix the warehouse's semantics.

Values here must stay exactly as written: they decide which rows are valid, how
trip keys are spelled and which codes the checks accept.
"""

from __future__ import annotations

# Inclusive pickup bounds of a valid trip (both midnight, zone-less timestamps).
MIN_PICKUP = "2009-01-01 00:00:00"
MAX_PICKUP = "2025-01-01 00:00:00"

# A monthly drop names its month; a row is valid only if its pickup falls in it.
FILE_MONTH_PATTERN = r"yellow_tripdata_(\d{4}-\d{2})\.parquet"

# Text written for a NULL part of the trip key before hashing.
KEY_NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Published meter vendor codes and payment type codes accepted by the checks.
ACCEPTED_VENDOR_IDS = (1, 2, 6, 7)
ACCEPTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)

# Demand tiers, lowest first; the tier is the tercile of monthly trip counts.
TIERS = ("Low", "Medium", "High")

# Calendar dimension: one row per day from the start up to (excluding) the end.
CALENDAR_START = "2023-01-01"
CALENDAR_END_EXCLUSIVE = "2025-12-31"
