"""Versioned Parquet tables with upserts. Like the plain sinks, they commit by atomic rename and are safe to retry."""

import json
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from hopboard.sinks.folders import force_evaluation
from hopboard.storage import OwnPath, SharedPath

# This many segments with the same date and generation are compacted into one segment of the next generation.
# Both the segment count and write amplification then grow only logarithmically with the number of upserts.
PIECES_PER_MERGE = 8

RowFilter = Callable[[DataFrame], DataFrame]


def collect_distinct_dates(rows: DataFrame, date: Column) -> list[str]:
    """Collect the sorted distinct dates in ``rows``. The result is bounded by the date range, not the data volume."""
    return sorted(
        row[0] for row in rows.select(date.cast("string")).distinct().collect()
    )


class MergeKey(NamedTuple):
    """A deduplication rule that keeps the row with the highest ``newest`` value for each key in ``columns``.

    With ``whole_groups``, all rows tied for the highest value are kept, so a ranking is replaced as a unit.
    """

    columns: list[str]
    newest: str = "revision"
    whole_groups: bool = False

    def current(self, rows: DataFrame) -> DataFrame:
        rank = F.rank() if self.whole_groups else row_number()
        key_window = Window.partitionBy(*self.columns).orderBy(desc(self.newest))
        return (
            rows.withColumn("_place", rank.over(key_window))
            .filter("_place = 1")
            .drop("_place")
        )


LATEST_OFFSET = MergeKey(["record_key"], "log_offset")


class _Segment(NamedTuple):
    folder: str
    date: str | None
    generation: int


class Table:
    """A versioned table that supports overwrites and upserts, optionally partitioned by the ``date`` expression.

    Each version is a small JSON manifest listing its data directories (*segments*). An upsert appends
    segments, so its cost is proportional to the change; ``key`` determines which rows are current. Readers
    need only the path. Earlier versions remain readable until :meth:`vacuum`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: Column | None = None,
        key: MergeKey | None = None,
    ):
        self._spark = spark
        self._date = date
        self._key = key
        self._root = SharedPath(spark, path)
        self._listings = self._root / "versions"
        self._own_pieces: dict[str, OwnPath] = {}
        self._own_listings: dict[int, OwnPath] = {}

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return sorted(map(int, self._listings.labels("version")))

    def notes(self, before: int | None = None) -> dict:
        """Return the metadata saved with the latest version, or the latest version below ``before``."""
        return self._newest(before).get("notes", {})

    def read(
        self,
        dates: Collection[str] | None = None,
        before: int | None = None,
        narrow: RowFilter | None = None,
    ) -> DataFrame | None:
        """Read the latest version, or the latest version below ``before``. Return None if there is none.

        ``narrow`` filters before deduplication, so excluded keys skip the shuffle. It must keep or drop whole keys.
        """
        manifest = self._newest(before)
        if "schema" not in manifest:
            return None
        segments = [
            segment
            for segment in manifest["pieces"]
            if dates is None or segment.date in dates
        ]
        return self._rows(manifest, segments, narrow)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        dates: Collection[str] | None = None,
        **notes: object,
    ) -> DataFrame:
        """Overwrite the table, or only the ``dates`` partitions, unless ``version`` exists. Return ``rows`` as stored."""
        version, exists = self._claim(version)
        if not exists:
            retained = (
                []
                if dates is None
                else [
                    segment
                    for segment in self._newest()["pieces"]
                    if segment.date not in dates
                ]
            )
            self._publish(version, retained, rows, notes)
        return self._added_by(version)

    def upsert(
        self, rows: DataFrame, version: int | None = None, **notes: object
    ) -> DataFrame:
        """Merge ``rows`` into the table, unless ``version`` exists. Return ``rows`` as stored."""
        version, exists = self._claim(version)
        if exists:
            force_evaluation(rows)
        else:
            self._publish(version, self._compacted(self._newest()), rows, notes)
        return self._added_by(version)

    def vacuum(self, keep: int = 2) -> None:
        """Delete files written by this instance that the latest ``keep`` versions do not reference.

        Two versions are enough for a stream to retry its last batch. Files from other runs are never deleted.
        """
        retained_versions = self.versions()[-keep:]
        for version in self._own_listings.keys() - set(retained_versions):
            self._own_listings.pop(version).remove()
        for folder in self._own_pieces.keys() - self._folders_of(retained_versions):
            self._own_pieces.pop(folder).remove()

    def leftovers(self) -> list[str]:
        """Return the paths of segments not referenced by the latest version, for external cleanup."""
        folders = [
            segment.folder
            for name in self._root.labels("rows")
            for segment in self._pieces_in(f"rows={name}")
        ]
        return [
            f"{self._root}/{folder}"
            for folder in sorted(set(folders) - self._folders_of(self.versions()[-1:]))
        ]

    def _claim(self, version: int | None) -> tuple[int, bool]:
        versions = self.versions()
        next_version = max(versions, default=-1) + 1
        if version is not None and version < next_version and version not in versions:
            raise ValueError(f"{self._root} is already past version {version}")
        return next_version if version is None else version, version in versions

    def _listing(self, version: int) -> dict:
        manifest = json.loads((self._listings / f"version={version}").read_text())
        return manifest | {
            name: [_Segment(*segment) for segment in manifest[name]]
            for name in ("pieces", "added")
        }

    def _newest(self, before: int | None = None) -> dict:
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self._listing(versions[-1]) if versions else {"pieces": []}

    def _folders_of(self, versions: list[int]) -> set[str]:
        return {
            segment.folder
            for version in versions
            for segment in self._listing(version)["pieces"]
        }

    def _added_by(self, version: int) -> DataFrame:
        manifest = self._listing(version)
        return self._rows(manifest, manifest["added"])

    def _rows(
        self, manifest: dict, pieces: list[_Segment], narrow: RowFilter | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        rows = reader.parquet(*[f"{self._root}/{segment.folder}" for segment in pieces])
        rows = narrow(rows) if narrow else rows
        has_overlap = len({segment.date for segment in pieces}) < len(pieces)
        return (
            MergeKey(*manifest["key"]).current(rows)
            if manifest["key"] and has_overlap
            else rows
        )

    def _compacted(self, manifest: dict) -> list[_Segment]:
        segments = manifest["pieces"]
        for (date, generation), count in Counter(
            (segment.date, segment.generation) for segment in segments
        ).items():
            if count >= PIECES_PER_MERGE:
                to_compact = [
                    segment
                    for segment in segments
                    if (segment.date, segment.generation) == (date, generation)
                ]
                retained = [
                    segment for segment in segments if segment not in to_compact
                ]
                segments = retained + self._write(
                    self._rows(manifest, to_compact), generation + 1
                )
        return segments

    def _pieces_in(self, folder: str, generation: int = 0) -> list[_Segment]:
        path = self._root / folder
        date_segments = [
            _Segment(f"{folder}/date={date}", date, generation)
            for date in path.labels("date")
        ]
        return (
            date_segments
            if self._date is not None or date_segments
            else [_Segment(folder, None, generation)]
        )

    def _write(self, rows: DataFrame, generation: int = 0) -> list[_Segment]:
        folder = OwnPath(self._root, "rows=")
        if self._date is None:
            rows.write.parquet(str(folder))
        else:
            rows.withColumn("date", self._date).write.partitionBy("date").parquet(
                str(folder)
            )
        segments = self._pieces_in(folder.name, generation)
        for segment in segments:
            self._own_pieces[segment.folder] = (
                folder.child(f"date={segment.date}") if segment.date else folder
            )
        return segments

    def _publish(
        self, version: int, kept: list[_Segment], rows: DataFrame, notes: dict
    ) -> None:
        added_segments = self._write(rows)
        table_metadata = {"schema": rows.schema.jsonValue(), "key": self._key}
        manifest = json.dumps(
            {
                **table_metadata,
                "pieces": kept + added_segments,
                "added": added_segments,
                "notes": notes,
            }
        )
        self._own_listings[version] = self._listings.add_file(
            f"version={version}", manifest
        )
