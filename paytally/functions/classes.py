"""Classification of commission items and ledger lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions import codes

# Maps each income and deduction column of the statement to the general-ledger group and tax flag
# of the lines aggregated into it.
BUCKETS = {
    "bonus": (codes.BONUS, codes.TAXABLE),
    "allowance": (codes.ALLOWANCE, codes.TAXABLE),
    "commission": (codes.COMMISSION, codes.TAXABLE),
    "contest": (codes.CONTEST, codes.TAXABLE),
    "upfront_fee": (codes.UPFRONT_FEE, codes.TAXABLE),
    "other_taxable_income": (codes.OTHER_INCOME, codes.TAXABLE),
    "other_taxable_deduction": (codes.OTHER_DEDUCTION, codes.TAXABLE),
    "other_non_taxable_income": (codes.OTHER_INCOME, codes.NON_TAXABLE),
    "other_non_taxable_deduction": (codes.OTHER_DEDUCTION, codes.NON_TAXABLE),
    "debt_clearance": (codes.DEBT_CLEARANCE, codes.NON_TAXABLE),
    "woff": (codes.WRITE_OFF, codes.NON_TAXABLE),
    "won": (codes.WRITE_ON, codes.NON_TAXABLE),
}
# The upfront fee is shown on the statement, but is neither counted as income nor paid out.
TAXABLE_BUCKETS = (
    "bonus",
    "allowance",
    "commission",
    "contest",
    "other_taxable_income",
    "other_taxable_deduction",
)
TAX_FREE_BUCKETS = (
    "other_non_taxable_income",
    "other_non_taxable_deduction",
    "woff",
    "won",
)
PAYING_BUCKETS = (*TAXABLE_BUCKETS, *TAX_FREE_BUCKETS, "debt_clearance")

# Advances are a valid group, although they have no statement column.
KNOWN_GROUPS = sorted({codes.ADVANCE, *(group for group, _ in BUCKETS.values())})


def commission_class() -> Column:
    """Return a commission item's pay type, or null for an instalment with no valid policy year."""
    policy_year = F.col("component_year")
    return (
        F.when(F.col("frequency") == codes.SINGLE_PREMIUM, codes.SINGLE_COMMISSION)
        .when(policy_year == 1, codes.FIRST_YEAR_COMMISSION)
        .when(policy_year > 1, codes.RENEWAL_COMMISSION)
    )


def statement_bucket() -> Column:
    """Return the name of the statement column that a classified line maps to, or null.

    The group is matched case-insensitively; the tax flag must match exactly.
    """
    map_entries = ", ".join(
        f"'{flag}/{group}', '{name}'" for name, (group, flag) in BUCKETS.items()
    )
    return F.expr(
        f"try_element_at(map({map_entries}), concat(tax_nontax, '/', upper(type_group)))"
    )
