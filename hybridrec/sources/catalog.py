"""The typed catalogue tables and how to load them.

A :class:`Catalog` bundles the six tables every job reads. It can be built
from a folder of Parquet tables (the usual case), from a raw text dump via
:mod:`hybridrec.sources.dump`, or from any DataFrames a caller already has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "novels",
    "novel_titles",
    "members",
    "list_entries",
    "tag_defs",
    "tag_votes",
    "seed_requests",
)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One Parquet table ``<path>/<name>.parquet``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The catalogue tables, each an ordinary (lazy) DataFrame.

    Any table may be ``None`` when a job does not need it.
    """

    novels: DataFrame | None = None
    titles: DataFrame | None = None
    members: DataFrame | None = None
    list_entries: DataFrame | None = None
    tag_defs: DataFrame | None = None
    tag_votes: DataFrame | None = None
    requests: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "Catalog":
        """Tables ``novels``, ``novel_titles``, ``members``, ``list_entries``,
        ``tag_defs``, ``tag_votes`` and ``seed_requests`` under ``path``."""

        def t(name: str) -> DataFrame:
            return read_table(spark, path, name)

        return cls(
            novels=t("novels"),
            titles=t("novel_titles"),
            members=t("members"),
            list_entries=t("list_entries"),
            tag_defs=t("tag_defs"),
            tag_votes=t("tag_votes"),
            requests=t("seed_requests"),
        )

    def replace(self, **tables: DataFrame) -> "Catalog":
        """A copy with some tables swapped, e.g. a filtered ``list_entries``."""
        fields = {k: getattr(self, k) for k in self.__dataclass_fields__}
        fields.update(tables)
        return Catalog(**fields)
