"""Tables that outlive the job that wrote them and hold one row for each key.

A stored table is a large part and a small part with recent changes, both
plain Parquet folders that are never altered.  Adding rows merges them into the
small part only.  Once that has grown to a share of the large one, the two are
merged into a new large part, so each row is rewritten a few times as a table
doubles, however many batches arrive.  Every addition ends by publishing a
new version, which names the two parts; the next job finds the latest version
and goes on from there.  A job that dies before it publishes leaves the table
as it was.

The merge has to be a "best row of each key" rule that gives the same result in
any order and when rows come again.  So an interrupted job is simply repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.session import list_files, path_exists
from lotwise.sources.tables import write_snapshot

#: Changes are merged into the large part when they reach one row for so many of its rows.
SHARE = 8


class StoredTable:
    """The table kept under ``folder``, with columns ``schema`` and one row for each ``key`` by the rule ``merge``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], key: str = "url"):
        self.spark, self.folder, self.schema, self.merge, self.key = spark, folder.rstrip("/"), schema, merge, key

    def _published(self) -> tuple[int, dict[str, str | None]]:
        """Number and parts of the latest version; a table without one is empty."""
        versions = f"{self.folder}/versions"
        done = [p.split("/")[-2] for p in list_files(self.spark, versions) if p.endswith("/_SUCCESS")] if path_exists(self.spark, versions) else []
        if not done:
            return 0, {"whole": None, "changes": None}
        return int(max(done)), json.loads(self.spark.read.text(f"{versions}/{max(done)}").first()[0])

    def _load(self, part: str | None, columns: list[str] | None = None) -> DataFrame:
        if part is None:
            found = self.spark.createDataFrame([], self.schema)
        else:
            found = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{part}")
        return found.select(columns) if columns else found

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        write_snapshot(rows.select(self.schema.fieldNames()), f"{self.folder}/{part}")
        return part

    def _merged(self, parts: dict[str, str | None], merge: Callable[[DataFrame], DataFrame] | None = None, columns: list[str] | None = None) -> DataFrame:
        """Both parts as one table.  Only keys with changes are merged; the other rows are passed on as they are."""
        whole, merge = self._load(parts["whole"], columns), merge or self.merge
        if parts["changes"] is None:
            return whole
        changes = self._load(parts["changes"], columns)
        changed = self._load(parts["changes"], [self.key])
        touched = merge(whole.join(changed, self.key, "left_semi").select(whole.columns).unionByName(changes)).select(whole.columns)
        return whole.join(changed, self.key, "left_anti").select(whole.columns).unionByName(touched)

    def read(self, columns: list[str] | None = None, merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The table as last published, or only some ``columns`` of it if ``merge`` can do without the others."""
        return self._merged(self._published()[1], merge, columns)

    def add(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table and publish the result.  One job at a time may add to a table; a second one fails."""
        version, parts = self._published()
        recent = self._load(parts["changes"]).unionByName(rows) if parts["changes"] else rows
        written = self._write(self.merge(recent))
        count = lambda part: self._load(part).count()  # from the files' footers
        if parts["whole"] is None:
            parts = {"whole": written, "changes": None}
        else:
            parts = {"whole": parts["whole"], "changes": written}
            if count(written) * SHARE >= count(parts["whole"]):
                parts = {"whole": self._write(self._merged(parts)), "changes": None}
        (self.spark.range(1).coalesce(1).select(F.lit(json.dumps(parts)).alias("value"))
         .write.mode("errorifexists").text(f"{self.folder}/versions/{version + 1:010d}"))

    def unused_parts(self) -> list[str]:
        """Folders that the latest version no longer needs: they can go as soon as no job reads an older version."""
        used = set(self._published()[1].values())
        parts = {p.removeprefix(f"{self.folder}/").split("/")[0] for p in list_files(self.spark, self.folder)}
        return sorted(f"{self.folder}/{p}" for p in parts if p.startswith("part-") and p not in used)
