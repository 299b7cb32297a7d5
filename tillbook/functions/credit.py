"""Per-application credit features, computed from the typed claims array without a shuffle.

A feature with no applicable data returns one of two sentinel values instead of null.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    datediff,
    lit,
    nullifzero,
    size,
    transform,
    when,
    zeroifnull,
)

NO_CLAIMS = -3
NO_QUALIFYING_CLAIM = -1

RECENT_DAYS = 180
# Lender codes whose loans do not count towards the exposure.
EXCLUDED_LENDERS = ("LIZ", "LOM", "MKO", "SUG")


def has_claims(claims: Column) -> Column:
    """Return true if the claims array is neither null nor empty."""
    return claims.isNotNull() & (size(claims) > 0)


def is_eligible_lender(
    bank: Column, excluded_lenders: Collection[str] = EXCLUDED_LENDERS
) -> Column:
    """Return true for a non-null lender code that is not in ``excluded_lenders``, using exact matching."""
    return bank.isNotNull() & ~bank.isin(*excluded_lenders)


def recent_claim_count(
    claims: Column, as_of: Column | date, lookback_days: int = RECENT_DAYS
) -> Column:
    """Count distinct claim ids dated less than ``lookback_days`` before ``as_of``, or after it.

    All null ids together count as one. Returns ``NO_CLAIMS`` instead of zero.
    """
    recent_claims = F.filter(
        claims, lambda claim: datediff(lit(as_of), claim["claim_date"]) < lookback_days
    )
    return coalesce(
        nullifzero(array_size(array_distinct(recent_claims["claim_id"]))),
        lit(NO_CLAIMS),
    )


def disbursed_exposure(
    claims: Column, excluded_lenders: Collection[str] = EXCLUDED_LENDERS
) -> Column:
    """Sum the outstanding balances of loans with a contract date and an eligible lender, including duplicates."""
    loans = F.filter(
        claims,
        lambda claim: claim["contract_date"].isNotNull()
        & is_eligible_lender(claim["bank"], excluded_lenders),
    )
    exposure = aggregate(
        array_compact(loans["loan_summa"]),
        lit(None).cast("double"),
        lambda acc, balance: zeroifnull(acc) + balance,
    )
    return when(
        has_claims(claims), coalesce(exposure, lit(NO_QUALIFYING_CLAIM))
    ).otherwise(NO_CLAIMS)


def days_since_last_loan(
    claims: Column, until: Column | date, dated_by: str = "contract_date"
) -> Column:
    """Count calendar days from the latest ``dated_by`` date of a claim with a granted amount to ``until``."""
    funded_claims = F.filter(claims, lambda claim: claim["summa"].isNotNull())
    return _days_since(claims, array_max(funded_claims[dated_by]), until)


def history_days(claims: Column, until: Column | date) -> Column:
    """Count calendar days from the earliest claim to ``until``."""
    return _days_since(claims, array_min(claims["claim_date"]), until)


def large_claim_count(claims: Column, threshold: float) -> Column:
    """Count claims with a granted amount of at least ``threshold``."""
    large_amounts = F.filter(claims["summa"], lambda amount: amount >= threshold)
    return when(has_claims(claims), size(large_amounts)).otherwise(NO_CLAIMS)


def filter_claims_until(claims: Column, as_of: Column) -> Column:
    """Keep claims that are undated or dated on or before ``as_of``."""
    return F.filter(
        claims,
        lambda claim: claim["claim_date"].isNull() | (claim["claim_date"] <= as_of),
    )


def claims_as_of(claims: Column, as_of: Column) -> Column:
    """Return the point-in-time history at ``as_of``, dropping later claims and nulling later contract dates."""

    def mask_future_contract_date(claim: Column) -> Column:
        return claim.withField(
            "contract_date",
            when(claim["contract_date"] <= as_of, claim["contract_date"]),
        )

    return transform(filter_claims_until(claims, as_of), mask_future_contract_date)


def _days_since(claims: Column, start_date: Column, until: Column | date) -> Column:
    # Derive the sentinels from the inputs, because an actual date difference can also be null, -1 or -3.
    return (
        when(~has_claims(claims), NO_CLAIMS)
        .when(start_date.isNull(), NO_QUALIFYING_CLAIM)
        .otherwise(datediff(lit(until).cast("date"), start_date))
    )
