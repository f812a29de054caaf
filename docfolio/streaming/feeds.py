"""Read a collection as a stream and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from docfolio.files import HadoopDirectory
from docfolio.sources.database import Database, open_database, read_collection
from docfolio.warehouse.loading import ApplyBatch
from docfolio.warehouse.store import Load, Warehouse

# Minimum number of micro-batches to split a backlog into, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3

# Maximum input size per micro-batch, unless a single file is larger. Overridden by the maxBytesPerTrigger option.
MAX_BATCH_BYTES = 4 * 2**30

# Minimum split size for a single-file source, unless smaller splits are needed to give every batch one.
MIN_SPLIT_BYTES = 2**19


class Stream:
    """A streaming job that reads from a directory of collections and writes to a warehouse.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes all data that has
    arrived since the last run and exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Database | str,
        target: str | None,
        interval: str | None,
    ) -> None:
        self.name = name
        self.database: Database = open_database(spark, source)
        self.warehouse = Warehouse(spark, target)
        self.interval = interval

    def follow(
        self,
        collection: str,
        apply_batch: ApplyBatch,
        schema: str | None = None,
        unique_by: Sequence[str] = (),
    ) -> None:
        """Apply each micro-batch of a collection in a separate load, reading all fields or only those in ``schema``.

        ``unique_by`` deduplicates the stream, keeping the first row per key. There is no watermark, so keys are never
        evicted from Spark's state store and duplicates are dropped however late they arrive.

        Spark may replay the last micro-batch after a restart. Each load records its batch ID, so committed batches are
        skipped.
        """
        warehouse = self.warehouse
        static_df = self._rows(collection, schema)

        def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if warehouse.unfinished(self.name, [batch_id]):
                with warehouse.load(self.name, batch_id) as load:
                    apply_batch(load, batch_df)
            elif unique_by:
                # Force evaluation of the skipped batch so the state store records its keys.
                batch_df.write.save(format="noop", mode="append")

        checkpoint_dir = self._set_up(collection)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_df = self._read(collection, static_df)
        stream_df = (
            stream_df.dropDuplicates(list(unique_by)) if unique_by else stream_df
        )
        writer = stream_df.writeStream.foreachBatch(apply_batch_once).trigger(**trigger)
        writer.start(
            checkpointLocation=warehouse.folder / checkpoint_dir
        ).awaitTermination()
        if self.name not in warehouse.snapshot().progress:
            # Apply an empty batch to create the job's tables.
            with warehouse.load() as load:
                apply_batch(load, static_df.limit(0))

    def _rows(self, collection: str, schema: str | None) -> DataFrame:
        """Read the collection as a static DataFrame, using its declared schema if there is no data to infer from."""
        if schema is None and self.database.size(collection) == 0:
            return read_collection(self.database.spark, self.database, collection)
        return self.database.collection(collection, schema)

    def _set_up(self, collection: str) -> str:
        """Initialize and validate the stream's state, and return its checkpoint directory.

        The path is stored in the warehouse state, so the checkpoint and the warehouse are reset together.
        """
        state_key = f"checkpoint:{self.name}"
        if state_key not in self.warehouse.snapshot().state:
            with self.warehouse.load() as load:
                load.state[state_key] = f"_streams/{self.name}-{load.id}"
                if not self.database.is_folder(collection):
                    self._split(load, collection)
        snapshot = self.warehouse.snapshot()
        if self.name in snapshot.progress and not snapshot.folder.exists(
            snapshot.state[state_key]
        ):
            raise FileNotFoundError(
                f"The checkpoint of {self.name} is gone, so its batches cannot be told apart."
            )
        staged_fingerprint = snapshot.state.get(self._pieces_table)
        if (
            staged_fingerprint is not None
            and staged_fingerprint != self.database.fingerprint(collection)
        ):
            raise ValueError(
                f"The file of {collection} has changed. Only a folder that gains files can be followed."
            )
        return snapshot.state[state_key]

    def _split(self, load: Load, collection: str) -> None:
        """Stage a single-file collection once as multiple files, since a stream cannot tail or split a single file."""
        files_per_batch = ceil(
            self.database.size(collection) / (BACKLOG_BATCHES * MIN_SPLIT_BYTES)
        )
        num_partitions = BACKLOG_BATCHES * max(
            min(files_per_batch, load.spark.sparkContext.defaultParallelism), 1
        )
        load.replace(
            self._pieces_table,
            self.database.collection(collection).repartition(num_partitions),
        )
        load.state[self._pieces_table] = self.database.fingerprint(collection)

    def _read(self, collection: str, df: DataFrame) -> DataFrame:
        location = self.database.location(collection)
        file_format = self.database.format
        options = self.database.options
        if staging_table := self.warehouse.snapshot().tables.get(self._pieces_table):
            location = self.warehouse.folder / staging_table.folders[0]
            file_format = staging_table.format
            options = {}
        # Without a long maxFileAge, Spark would skip a file that arrives with an old modification time.
        defaults = {"maxFileAge": "36500d"}
        if "maxFilesPerTrigger" not in options:
            # Add 10% headroom so files of nearly equal size do not require an extra batch.
            batch_bytes = (
                ceil(
                    1.1
                    * HadoopDirectory(df.sparkSession, location).size(".")
                    / BACKLOG_BATCHES
                )
                or 1
            )
            defaults["maxBytesPerTrigger"] = str(
                MAX_BATCH_BYTES if self.interval else min(batch_bytes, MAX_BATCH_BYTES)
            )
        return df.sparkSession.readStream.load(
            location, file_format, df.schema, **(defaults | options)
        )

    @property
    def _pieces_table(self) -> str:
        return f"_pieces__{self.name}"
