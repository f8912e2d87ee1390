"""Spark jobs for settling an insurer's payments to its sales partners."""

from paytally.jobs.settle import post_settlement, post_settlement_in_steps
from paytally.operators.scope import partner_list
from paytally.plans.run import Run
from paytally.plans.settlement import Settlement, settle, settle_range
from paytally.rules import CORRECTED_RULES, CURRENT_RULES, Rules
from paytally.session import build_session
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs
from paytally.sources.schemas import LEDGER, STATEMENTS

__all__ = [
    "CORRECTED_RULES",
    "CURRENT_RULES",
    "LEDGER",
    "STATEMENTS",
    "Books",
    "Inputs",
    "Rules",
    "Run",
    "Settlement",
    "build_session",
    "partner_list",
    "post_settlement",
    "post_settlement_in_steps",
    "settle",
    "settle_range",
]
