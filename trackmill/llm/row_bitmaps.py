"""Filter documents at scan time with bitmaps, so excluded rows are never shuffled, however large the selection.

A row's address is its file and its row index within that file. Selected addresses are stored as per-file bitmaps,
split into 4 kB pages. Files are scanned in groups whose pages fit a fixed memory budget, and each group's pages are
broadcast to the tasks that scan it. Each group's output is materialised before the next group starts, so only one
group's pages are in memory at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    expr,
    getbit,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from trackmill.llm.corpus import stage_to_parquet, select_texts
from trackmill.operators.skew import lookup_join
from trackmill.runtime.sizes import is_parquet_scan

# Files are identified by a hash of their path.
ADDRESS_COLUMNS = ["file", "row"]
PAGE_BYTES = 4096
BUDGET_SETTING = "spark.trackmill.bitmapBytes"
BUDGET_BYTES = 64 << 20


def select_texts_with_address(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Like `select_texts`, plus `ADDRESS_COLUMNS`. Input that is not a Parquet scan is staged to Parquet first."""
    if not is_parquet_scan(documents):
        documents = stage_to_parquet(documents, "documents")
    metadata = documents.metadataColumn("_metadata")
    address_columns = xxhash64(metadata["file_path"]).alias("file"), metadata[
        "row_index"
    ].alias("row")
    return select_texts(documents, *address_columns, *extra_columns)


@dataclass(frozen=True)
class RowBitmaps:
    """Bitmap index: the table `pages(file, page, bitmap)` and the inclusive file hash range of each scan group."""

    pages: DataFrame
    groups: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, addresses: DataFrame) -> Self:
        """Build bitmaps for `addresses`. Collects one count per file, which is smaller than Spark's file listing."""
        pages = addresses.groupBy("file", _page().alias("page")).agg(
            bitmap_construct_agg(_bit_offset()).alias("bitmap")
        )
        pages = stage_to_parquet(pages, "row-bitmaps")
        max_pages = (
            int(pages.sparkSession.conf.get(BUDGET_SETTING, str(BUDGET_BYTES)))
            // PAGE_BYTES
        )
        group_starts, n_group_pages = [-(1 << 63)], 0
        for file_hash, n_pages in sorted(pages.groupBy("file").count().collect()):
            if n_group_pages and n_group_pages + n_pages > max_pages:
                group_starts.append(file_hash)
                n_group_pages = 0
            n_group_pages += n_pages
        return cls(
            pages,
            [(start, end - 1) for start, end in pairwise([*group_starts, 1 << 63])],
        )

    @classmethod
    def of_documents(cls, df: DataFrame, selected_ids: DataFrame) -> Self:
        """Build bitmaps for rows whose `doc_id` is in `selected_ids`. Reads only `doc_id` and `ADDRESS_COLUMNS`."""
        return cls.of(
            lookup_join(
                df.select("doc_id", *ADDRESS_COLUMNS),
                selected_ids.select("doc_id"),
                ["doc_id"],
                "left_semi",
            )
        )

    def marked(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select `columns` from exactly the rows whose bit is set. `df` must include `ADDRESS_COLUMNS`."""
        return self._filtered(df, columns, "left_semi")

    def unmarked(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select `columns` from the rows whose bit is not set. `df` must include `ADDRESS_COLUMNS`."""
        return self._filtered(df, columns, "left_anti")

    def _filtered(
        self, df: DataFrame, columns: Sequence[Column | str], how: str
    ) -> DataFrame:
        byte = conv(
            F.hex(
                substring(
                    "_bitmap", shiftright(_bit_offset(), 3).cast("int") + 1, lit(1)
                )
            ),
            16,
            10,
        )
        is_set = getbit(byte.cast("int"), (_bit_offset() % 8).cast("int")) == 1
        join_condition = (
            (col("file") == col("_file")) & (_page() == col("_page")) & is_set
        )
        group_dfs = []
        for min_hash, max_hash in self.groups:
            in_group = col("file").between(min_hash, max_hash)
            pages = broadcast(
                self.pages.filter(in_group).toDF("_file", "_page", "_bitmap")
            )
            group_dfs.append(
                df.filter(in_group).join(pages, join_condition, how).select(*columns)
            )
        return reduce(
            DataFrame.union,
            (stage_to_parquet(part, "picked") for part in group_dfs[:-1]),
            group_dfs[-1],
        )


def _page() -> Column:
    return expr(f"`row` DIV {8 * PAGE_BYTES}")


def _bit_offset() -> Column:
    return col("row") % (8 * PAGE_BYTES)
