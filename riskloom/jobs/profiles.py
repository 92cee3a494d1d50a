"""Account profile table, initialized from the history and updated incrementally from new exports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.loads import load_new_files
from riskloom.operators.accounts import ACCOUNT_KEY, account_totals, merge_totals
from riskloom.operators.csv_lines import empty_text_as_null, select_valid_lines
from riskloom.sources.tables import UpsertTable

# The first batch id is reserved for the initial load from history. Export loads use the subsequent ids.
_HISTORY_BATCH_ID = 0


def profile_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of totals per role and account stored in ``output_dir``."""
    return UpsertTable(spark, f"{output_dir}/profiles", ACCOUNT_KEY)


def store_profiles(history: DataFrame, output_dir: str) -> UpsertTable:
    """Initialize profiles from the history, unless already done. Sorting enables data skipping for small lookups."""
    table = profile_table(history.sparkSession, output_dir)
    table.write(
        account_totals(history).sortWithinPartitions(*ACCOUNT_KEY), _HISTORY_BATCH_ID
    )
    return table


def upsert_profiles_from_exports(lines: DataFrame, output_dir: str) -> UpsertTable:
    """Merge new exports into the stored profiles, rewriting only the affected accounts."""
    table = profile_table(lines.sparkSession, output_dir)

    def upsert_batch(parsed_df: DataFrame, load_id: int) -> None:
        batch_totals = account_totals(empty_text_as_null(select_valid_lines(parsed_df)))
        table.write(
            merge_totals(batch_totals, table.read()), _HISTORY_BATCH_ID + 1 + load_id
        )

    load_new_files(lines, output_dir, upsert_batch)
    return table
