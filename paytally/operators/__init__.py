"""Settlement steps, implemented as DataFrame transformations.

Every step includes ``pay_date`` in its keys, so it can process one period or many at once.
"""
