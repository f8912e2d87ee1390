"""Business rule configuration for settlement runs."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Rules:
    """Feature flags that each correct one known defect in the current partner payment rules.

    With every flag off, a run reproduces current payments, defects included, so that it can be
    reconciled with past statements. Finance can then adopt the corrections one at a time.

    Attributes:
        partner_holds: Apply holds on the whole payment, and their releases. Currently they are
            ignored.
        exclude_agent_adjustments: Exclude agents' manual adjustments from partner payments.
            Currently a run without a partner list pays them.
        dedupe_eligibility: Pay a commission item once, and only if its own channel is due.
            Currently it is paid once for every matching scheme and calendar row.
        carry_idle_periods: Take the opening balance from the latest prior statement. Currently
            only the previous cutoff is used, so one idle period loses the balance.
        reset_on_year_change: Reset year-to-date income when the year changes. Currently it
            resets at every January cutoff.
        carry_by_channel: Track balances per partner and channel. Currently they are tracked per
            partner, and multiple prior statements multiply the period's totals.
    """

    partner_holds: bool = False
    exclude_agent_adjustments: bool = False
    dedupe_eligibility: bool = False
    carry_idle_periods: bool = False
    reset_on_year_change: bool = False
    carry_by_channel: bool = False

    def __post_init__(self) -> None:
        if self.partner_holds and not self.carry_by_channel:
            raise ValueError(
                "partner_holds needs carry_by_channel: money is held per channel"
            )

    @classmethod
    def switches(cls) -> list[str]:
        """Return the names of all correction flags."""
        return [flag.name for flag in fields(cls)]

    @property
    def account(self) -> list[str]:
        """The key columns used to carry balances forward between periods."""
        return (
            ["partner_code", "channel"] if self.carry_by_channel else ["partner_code"]
        )

    @property
    def for_earnings(self) -> Rules:
        """A copy with only the flags that affect which earnings are posted to the ledger."""
        return Rules(
            exclude_agent_adjustments=self.exclude_agent_adjustments,
            dedupe_eligibility=self.dedupe_eligibility,
        )


# A valid rollout order for the corrections: earnings first, then the rules that depend on them.
ADOPTION_ORDER = (
    "exclude_agent_adjustments",
    "dedupe_eligibility",
    "carry_by_channel",
    "carry_idle_periods",
    "reset_on_year_change",
    "partner_holds",
)
CURRENT_RULES = Rules()
CORRECTED_RULES = Rules(**dict.fromkeys(Rules.switches(), True))
