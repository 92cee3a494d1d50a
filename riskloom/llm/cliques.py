"""Find a clique of mutually similar sets within a large group of near-duplicates.

If two sets contain ``a`` and ``b`` of the ``c`` tokens of a third, they share at least ``a + b - c``. The similarity
test on this bound decomposes into one term per set, so each set is tested once against its group's centre, and sets
that pass need no pairwise comparison. This is correct for any centre; a better one only lets more sets pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.batches import map_rows
from riskloom.llm.keys import left_join_skewed
from riskloom.workspace import materialize

# Approximate number of sets sampled per group. The centre consists of the tokens found in a majority of them.
_CENTRE_SAMPLE_SIZE = 32


def is_central(tokens: np.ndarray, centre: np.ndarray, percent: int) -> bool:
    """Test a set against the centre. Any two sets that pass have a Jaccard similarity of at least ``percent``."""
    overlap = len(np.intersect1d(tokens, centre, assume_unique=True))
    return (100 + percent) * (2 * overlap - len(centre)) >= 2 * percent * len(tokens)


def _compute_centre(voters: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        np.frombuffer(b"".join(voters["shingles"].to_pylist()), np.uint64),
        return_counts=True,
    )
    centre = tokens[2 * counts > voters.num_rows]
    return pa.table(
        {"neighbourhood": voters["neighbourhood"][:1], "centre": [centre.tobytes()]}
    )


def _filter_central_sets(percent: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for digest, tokens, centre in rows:
        if is_central(
            np.frombuffer(tokens, np.uint64), np.frombuffer(centre, np.uint64), percent
        ):
            yield digest, True


def find_central_sets(
    members: DataFrame, group_sizes: DataFrame, percent: int
) -> DataFrame:
    """Return the ``digest`` and a ``central`` flag for each set that is central to one of the given neighbourhoods.

    ``members`` holds document ``shingles``, and ``group_sizes`` the number of distinct ``sets`` per neighbourhood.
    """
    sampled = (
        left_join_skewed(members, group_sizes, "neighbourhood", "doc_id")
        .filter(f"pmod(hash(digest), ceil(sets / {_CENTRE_SAMPLE_SIZE})) = 0")
        .select("neighbourhood", "shingles")
        .distinct()
    )
    centres = sampled.groupBy("neighbourhood").applyInArrow(
        _compute_centre, "neighbourhood bigint, centre binary"
    )
    candidates = left_join_skewed(
        members, materialize(centres, "centres"), "neighbourhood", "doc_id"
    )
    candidates = candidates.filter("centre IS NOT NULL").select(
        "digest", "shingles", "centre"
    )
    central_sets = map_rows(
        candidates,
        partial(_filter_central_sets, percent),
        "digest binary, central boolean",
    )
    return materialize(central_sets.distinct(), "central-sets")
