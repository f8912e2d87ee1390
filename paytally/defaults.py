"""Default dates and partners for the named queries."""

from datetime import date

# The cutoff being settled, and the first day of its month.
CUTOFF = date(2025, 3, 31)
CURRENT_MONTH = date(2025, 3, 1)
YEAR_START = date(2025, 1, 1)
# Backfill start date; earlier statements are not recomputed.
BACKFILL_START = date(2023, 11, 1)

MID_MONTH_CUTOFF = date(2025, 1, 15)
REOPENED_CUTOFF = date(2025, 1, 31)
# Mimics operator input: extra whitespace, an empty entry, a duplicate and an unknown code.
PARTNER_LIST = " P0000000,P0000003 ,,P0000007,P0000003,NOPE"

# Feed rows that arrived on or after this date have not been processed yet.
FIRST_ARRIVAL = date(2025, 4, 1)
# Two months of runs: a cutoff, a rerun of it for three partners, and the next two cutoffs.
SUCCESSIVE_RUNS = (
    "2025-03-31; 2025-03-31 P0000007, P0000000,P0000003; 2025-04-15; 2025-04-30"
)
CUTOFFS_TO_EXPORT = "2025-02-28; 2025-03-31"
PRINTED_PAGE_LENGTH = 20
