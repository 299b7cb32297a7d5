"""Auto-increment ids for the sales table. An id is never reused, even after its sale has been dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tillbook.operators.ordering import with_row_number
from tillbook.sources.versions import Version
from tillbook.warehouse.tables import Fact


def with_next_ids(
    fact: Fact,
    draft: Version,
    df: DataFrame,
    order: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Assign sequential ids after the table's maximum id, as part of ``draft``. See :func:`with_row_number`.

    Without ``order``, rows are ordered by all columns, so the ids never depend on how ``df`` is partitioned.
    The version metadata stores a high-water mark and its load number, so only later loads are scanned.
    """
    key = fact.spec.key

    def get_max_id(source_df: DataFrame, known_max_id: int | None) -> int | None:
        return source_df.agg(greatest(F.max(key), lit(known_max_id))).first()[0]

    high_water_mark, last_scanned_load = draft.note.get("serial", (None, 0))
    max_id = get_max_id(
        fact.read_folders(lambda _, load_number: load_number > last_scanned_load),
        high_water_mark,
    )
    numbered_df = with_row_number(
        df, key, order or df.columns, start=(max_id or 0) + 1, where=where
    )
    draft.note["serial"] = (get_max_id(numbered_df, max_id), draft.number)
    return numbered_df


def insert_with_new_ids(fact: Fact, df: DataFrame) -> None:
    """Assign ids to rows that have every column except the key, and load them. Quarantined rows also consume an id."""
    with fact.change() as draft:
        fact.add_checked_rows(draft, with_next_ids(fact, draft, df))
