"""Code values used by the source systems."""

# schemes.cnb_type: the scheme pays a partner rather than one of its agents.
PARTNER_SCHEME = 2

# cutoff_calendar.cutoff_type: the only cutoff type that closes a pay period.
CLOSING_CUTOFF = "CNB_CUTOFF"

# scheme_calendar.result_type
FINAL_RESULT = "FINAL"

# commissions.frequency: number of premium instalments per year
SINGLE_PREMIUM = "00"
QUARTERLY_PREMIUM = "04"
MONTHLY_PREMIUM = "12"

# type_code of the three commission classes
SINGLE_COMMISSION = "SG_COM"
FIRST_YEAR_COMMISSION = "FY_COM"
RENEWAL_COMMISSION = "RY_COM"

# holds.holding_type
WHOLE_PAYMENT = "01"
ONE_COMPONENT = "02"

# holds.value_type
PERCENTAGE = "01"
FIXED_AMOUNT = "02"

# data_type: the source of a ledger line
SYSTEM = "SYSTEM"
ADHOC = "ADHOC"
HOLD_COMP = "HOLD_COMP"
RELEASE_COMP = "RELEASE_COMP"
HOLD_PARTNER = "HOLD_PARTNER"
RELEASE_PARTNER = "RELEASE_PARTNER"

# tax_nontax
TAXABLE = "Taxable"
NON_TAXABLE = "NonTaxable"

# type_group: the general-ledger classes
ADVANCE = "ADVANCE"
ALLOWANCE = "ALLOWANCE"
BONUS = "BONUS"
COMMISSION = "COMMISSION"
CONTEST = "CONTEST"
DEBT_CLEARANCE = "DEBT_CLEARANCE"
OTHER_DEDUCTION = "OTHER_DEDUCTION"
OTHER_INCOME = "OTHER_INCOME"
UPFRONT_FEE = "UPFRONT_FEE"
WRITE_OFF = "WOFF"
WRITE_ON = "WON"
