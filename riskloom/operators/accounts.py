"""Account profiles: the payment count and mean amount of each sender and receiver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null
from riskloom.operators.joins import HotKeys, prune_to_batch_keys, salted_lookup_join
from riskloom.operators.ordering import rank_rows
from riskloom.schema import ROLES, Role

ACCOUNT_KEY = ("role", "account")

Profiles = Mapping[Role, DataFrame]
"""Maps each role to a table keyed by its account column and holding any subset of its account features."""


def explode_by_role(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row per non-null sender or receiver, adding ``role`` and ``account``."""
    role_structs = ", ".join(
        f"named_struct('role', '{role.name}', 'account', {role.account})"
        for role in ROLES
    )
    return payments.selectExpr(f"inline(array({role_structs}))", "*").filter(
        "account IS NOT NULL"
    )


def account_totals(
    payments: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts and the amount sum per role and account. Unlike means, these can be merged."""
    amount = finite_or_null("amount")
    return (
        explode_by_role(payments)
        .groupBy(*ACCOUNT_KEY, *by)
        .agg(
            F.count("*").alias("freq"),
            F.count(amount).alias("amount_count"),
            F.zeroifnull(F.sum(amount)).alias("amount_sum"),
            *extra_aggs,
        )
    )


def merge_totals(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the accounts in ``new`` with their stored totals added."""
    sums = (
        f"new.{name} + coalesce(stored.{name}, 0) AS {name}"
        for name in ("freq", "amount_count", "amount_sum")
    )
    return (
        new.alias("new")
        .join(stored.alias("stored"), list(ACCOUNT_KEY), "left")
        .selectExpr(*ACCOUNT_KEY, *sums)
    )


def totals_to_means(totals: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert totals to ``freq`` and ``mean_amount``. The mean is null for an account with no finite amounts."""
    return totals.selectExpr(
        *ACCOUNT_KEY,
        "freq",
        "try_divide(amount_sum, amount_count) AS mean_amount",
        *extra_exprs,
    )


def profiles_from_totals(totals: DataFrame) -> Profiles:
    """Convert stored totals to the per-role profiles expected by ``attach_profiles``."""
    means = totals_to_means(totals)
    return {
        role: means.filter(f"role = '{role.name}'")
        .drop("role")
        .toDF(role.account, role.freq, role.mean)
        for role in ROLES
    }


def build_role_profile(payments: DataFrame, role: Role) -> DataFrame:
    """Compute the payment count and the mean of finite amounts for each non-null account in one role."""
    return (
        payments.filter(f"{role.account} IS NOT NULL")
        .groupBy(role.account)
        .agg(
            F.count("*").alias(role.freq),
            F.avg(finite_or_null("amount")).alias(role.mean),
        )
    )


def attach_profiles(
    payments: DataFrame, profiles: Profiles, row_id: Sequence[str]
) -> DataFrame:
    """Join the profile columns to every payment, defaulting to 0 for null or unknown accounts and missing means."""
    hot_keys_per_role = HotKeys.find_each(
        payments, *([role.account] for role in profiles)
    )
    enriched = payments
    for (role, profile), hot_keys in zip(
        profiles.items(), hot_keys_per_role, strict=True
    ):
        enriched = salted_lookup_join(
            enriched, profile, [role.account], hot_keys, row_id
        )
    profile_cols = [name for name in enriched.columns if name not in payments.columns]
    return enriched.select(
        *payments.columns, *(F.zeroifnull(name).alias(name) for name in profile_cols)
    )


def attach_profiles_to_batch(
    batch: DataFrame, profiles: Profiles, row_id: Sequence[str]
) -> DataFrame:
    """Apply ``attach_profiles`` to a cached micro-batch, first pruning the much larger profiles to its keys."""
    pruned_profiles = {
        role: prune_to_batch_keys(profile, batch, [role.account])
        for role, profile in profiles.items()
    }
    return attach_profiles(batch, pruned_profiles, row_id)


def with_account_features(
    payments: DataFrame, population: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """Add the sender's and receiver's frequency and mean amount, computed over ``population``."""
    return attach_profiles(
        payments, {role: build_role_profile(population, role) for role in ROLES}, row_id
    )


def sum_account_features(payments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum each account feature by low-cardinality grouping columns, without joining profiles to payments.

    Each account's feature is weighted by its number of payments in the group.
    """
    account_window = f"OVER (PARTITION BY {', '.join(ACCOUNT_KEY)})"
    contributions = account_totals(payments, by=by).selectExpr(
        "role",
        *by,
        f"double(freq) * sum(freq) {account_window} AS freq",
        f"freq * try_divide(sum(amount_sum) {account_window}, sum(amount_count) {account_window}) AS mean",
    )
    return contributions.groupBy(*by).agg(
        *(
            F.expr(
                f"coalesce(sum({input_col}) FILTER (WHERE role = '{role.name}'), 0) AS {output_col}"
            )
            for role in ROLES
            for input_col, output_col in (("freq", role.freq), ("mean", role.mean))
        )
    )


def rank_accounts(payments: DataFrame) -> DataFrame:
    """Assign each account a ``freq_rank`` within its role by descending payment count, breaking ties by name."""
    counts = (
        explode_by_role(payments).groupBy(*ACCOUNT_KEY).agg(F.count("*").alias("freq"))
    )
    return rank_rows(counts, ["role"], [F.desc("freq"), "account"], "freq_rank")
