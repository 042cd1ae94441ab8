"""The raw store as a list of folders, so that it can be compacted while it is written and read.

Every append writes a folder of its own for each day.  What belongs to the store is said by
numbered version files, each with all folders of one state; a version is renamed into
place and never changed, so a reader sees one state whole.  A writer whose number is taken
adds its change to the newer state.  Compaction replaces just the folders that it has
read: an append that came meanwhile stays, and if another compaction was faster, the
slower one's folder is dropped.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.time import as_date
from windvane.schema import OBSERVATION_COLUMNS, OBSERVATION_DDL

ROWS_PER_FILE = 5_000_000
#: A state of the store: the day of each folder.
State = dict[str, dt.date]


class SnapshotStore:
    """Observations under ``root``; any number of processes may append, compact and read at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)
        self._files.mkdirs(self._path("versions"))
        #: Folders that this object wrote and later replaced, with the time of that.
        self._replaced: dict[str, float] = {}

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    # ------------------------------------------------------------ versions

    def _latest(self) -> tuple[int, State]:
        numbers = [int(s.getPath().getName()) for s in self._files.listStatus(self._path("versions")) if s.getPath().getName().isdigit()]
        if not numbers:
            return 0, {}
        stream = self._files.open(self._path(f"versions/{max(numbers):012d}"))
        try:
            lines = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return max(numbers), {folder: dt.date.fromisoformat(day) for folder, day in (line.split("\t") for line in lines)}

    def _publish(self, number: int, state: State) -> bool:
        """Put a version in place; False if another writer has taken its number."""
        hidden = self._path(f"versions/_{uuid.uuid4().hex}")
        stream = self._files.create(hidden)
        stream.write(bytearray("\n".join(f"{folder}\t{day.isoformat()}" for folder, day in state.items()).encode()))
        stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), self._conf)
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            context.rename(self._files.makeQualified(hidden), self._files.makeQualified(self._path(f"versions/{number:012d}")), options)
            return True
        except Exception as error:
            self._files.delete(hidden, False)
            if "FileAlreadyExistsException" in str(error):
                return False
            raise

    def _change(self, change: Callable[[State], State | None]) -> bool:
        """Apply ``change`` to the latest state, again if another writer came first; it may give up with None."""
        while True:
            number, state = self._latest()
            changed = change(dict(state))
            if changed is None:
                return False
            if self._publish(number + 1, changed):
                return True

    # ------------------------------------------------------------ writing

    def _write(self, rows: DataFrame, files: int | None = None) -> State:
        """Write a folder for each day in ``rows``, which no reader sees yet."""
        name = f"data/{uuid.uuid4().hex}"
        rows = rows.select(*OBSERVATION_COLUMNS, F.col("obs_day").alias("day"))
        rows = rows.repartition(files) if files else rows.hint("rebalance", "day")
        rows.sortWithinPartitions("day", "loc_id", "obs_ts").write.partitionBy("day").parquet(f"{self.root}/{name}")
        folders = [s.getPath().getName() for s in self._files.listStatus(self._path(name)) if s.isDirectory()]
        return {f"{name}/{folder}": dt.date.fromisoformat(folder.removeprefix("day=")) for folder in folders if folder.startswith("day=")}

    def append(self, obs: DataFrame) -> None:
        """Add observations; all become visible at once."""
        new = self._write(obs)
        self._change(lambda state: state | new)

    def compact(self, day: str | dt.date, rows_per_file: int = ROWS_PER_FILE) -> bool:
        """Rewrite a day's folders as one with few files; False if there was nothing to gain or another was faster."""
        day = as_date(day)
        old = [folder for folder, its_day in self._latest()[1].items() if its_day == day]
        if len(old) < 2:
            return False
        rows = self._read(old)
        new = self._write(rows, files=-(-rows.count() // rows_per_file) or 1)
        done = self._change(lambda state: {f: d for f, d in state.items() if f not in old} | new if set(old) <= set(state) else None)
        self._replaced |= dict.fromkeys(old if done else new, time.time())
        return done

    def remove_replaced(self, grace: dt.timedelta = dt.timedelta(days=1)) -> int:
        """Delete folders that this object replaced more than ``grace`` ago, when no reader uses them any more."""
        gone = [folder for folder, since in self._replaced.items() if since <= time.time() - grace.total_seconds()]
        for folder in gone:
            self._files.delete(self._path(folder), True)
            del self._replaced[folder]
        return len(gone)

    # ------------------------------------------------------------ reading

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        rows = self.spark.read.schema(OBSERVATION_DDL)
        return (rows.parquet(*paths) if paths else self.spark.createDataFrame([], OBSERVATION_DDL)).select(*OBSERVATION_COLUMNS)

    def days(self) -> list[dt.date]:
        return sorted(set(self._latest()[1].values()))

    def read(self, days: Iterable[str | dt.date] | None = None) -> DataFrame:
        """The store as it is now, or some of its days; later changes don't alter the result."""
        wanted = None if days is None else set(map(as_date, days))
        return self._read([folder for folder, day in self._latest()[1].items() if wanted is None or day in wanted])
