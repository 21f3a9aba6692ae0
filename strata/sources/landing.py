"""Landing zone: one JSON file per document key, written once, plus an index of what landed.

Layout under a work root (a shared folder):

    landing/<feed>/batch=<n>/<doc_id>_<page>.json   one landed document per file
    landing_ledger/batch=<n>/kind=landed/            Parquet: feed, doc_id, page, name, fetch_id, fetched_at
    landing_ledger/batch=<n>/kind=rejected/          Parquet: fetch_id, feed, url, reason (quarantine)

A key lands the first time it is seen; later content for it is ignored. Each run lands into
its own batch folder, so later steps find new documents by listing a few folders instead of
tracking every file. The files and the ledger rows of a batch are written by one job whose
ledger output is committed last: a batch present in the ledger is complete. Re-running a batch rewrites the same files with the same content (the
winning fetch of a key never changes, since new fetches only add larger fetch ids), which
makes a retried or repeated run harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.sources.paths import open_folder

LANDED_KEY = ["feed", "doc_id", "page"]
INDEX_COLUMNS = ["feed", "doc_id", "page", "name", "fetch_id", "fetched_at"]
REJECTED_COLUMNS = ["fetch_id", "feed", "url", "reason"]
LEDGER_COLUMNS = ["feed", "doc_id", "page", "name", "fetch_id", "fetched_at", "url", "reason"]
LEDGER_SCHEMA = ("feed string, doc_id bigint, page bigint, name string, fetch_id bigint, fetched_at timestamp, "
                 "url string, reason string, batch int, kind string")
OBJECT_STORES = {"s3", "gcs", "abfs"}
READ_BYTES = 8 << 20  # texts of files that are handed on together


@dataclass(frozen=True)
class Layout:
    """Folders of one warehouse under ``root``."""

    root: str

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._join("landing")

    def feed_folder(self, feed: str) -> str:
        return self._join("landing", feed)

    def batch_folder(self, feed: str, batch: int) -> str:
        return self._join("landing", feed, f"batch={batch}")

    @property
    def ledger(self) -> str:
        return self._join("landing_ledger")

    def staging(self, feed: str) -> str:
        return self._join("staging", feed)

    def table(self, name: str) -> str:
        return self._join("warehouse", name)

    @property
    def check_log(self) -> str:
        return self._join("check_log")

    @property
    def era_checks(self) -> str:
        return self._join("era_checks")

    @property
    def applied_refetches(self) -> str:
        return self._join("applied_refetches")

    @property
    def fetch_attempts(self) -> str:
        return self._join("fetch_attempts")

    def fetches(self, feed: str) -> str:
        return self._join("fetches", feed)

    @property
    def published(self) -> str:
        return self._join("marts", "_published")

    def marts(self, state: str) -> str:
        return self._join("marts", state)

    def checkpoint(self, name: str) -> str:
        return self._join("checkpoints", name)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """Read a dataset, or None when its folder does not exist yet (first run).

    A ``schema`` is needed where a run may have written no rows and so no files.
    """
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def document_file_name(doc_id, page) -> F.Column:
    """File name of a landed document: ``<doc_id>_<page>.json``."""
    return F.concat(F.col(doc_id).cast("string"), F.lit("_"), F.col(page).cast("string"), F.lit(".json"))


def _file_writer(root: str, passthrough: list[str]):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        # An object store shows a file only once it is complete. Elsewhere a file is written in a folder of the task's
        # own and then moved, so readers never see half a file, and tasks that fill one folder hardly wait for each other.
        own = None if filesystem.type_name in OBJECT_STORES else f"{base}/_{uuid.uuid4().hex}"
        made: set[str] = set()

        def ready(folder: str) -> str:
            if folder not in made:
                filesystem.create_dir(folder, recursive=True)
                made.add(folder)
            return folder

        try:
            for batch in batches:
                texts = batch["text"]
                for place, (folder, file_name) in enumerate(zip(batch["folder"].to_pylist(), batch["file_name"].to_pylist())):
                    text = texts[place]
                    if not text.is_valid:
                        continue  # a row that records something without a file (a rejected fetch)
                    target = f"{ready(f'{base}/{folder}')}/{file_name}"
                    written = f"{ready(own)}/{file_name}" if own else target
                    with filesystem.open_output_stream(written) as out:
                        out.write(text.as_buffer())
                    if own:
                        filesystem.move(written, target)
                yield batch.select(passthrough) if passthrough else pa.RecordBatch.from_pydict({"files": [batch.num_rows]})
        finally:
            if own in made:
                filesystem.delete_dir(own)

    return write


def written_text_files(rows: DataFrame, root: str, passthrough: list[str]) -> DataFrame:
    """Lazily write each row's ``text`` to ``<root>/<folder>/<file_name>``; yields ``passthrough``.

    Spark's file writers name their own part files; a landing zone needs one file per key with
    a chosen name. Each task writes its rows through Arrow's file system layer (local, HDFS or
    object stores by URI), so the work is spread over the cluster, and hands the ``passthrough``
    columns of the rows it wrote on to the rest of the plan. Names are deterministic, so a
    retried task rewrites the same files.
    """
    schema = rows.select(*passthrough).schema
    return rows.select("folder", "file_name", "text", *passthrough).mapInArrow(_file_writer(root, passthrough), schema)


def write_text_files(rows: DataFrame, root: str) -> int:
    """Write each row's ``text`` to ``<root>/<folder>/<file_name>``, compressed where the name ends in ``.gz``; return the number of files."""
    written = rows.select("folder", "file_name", "text").mapInArrow(_file_writer(root, []), "files long")
    total = written.agg(F.sum("files")).first()[0]
    return int(total or 0)


def _as_text(contents: list[bytes]) -> pa.Array:
    """File contents as a column of text; bytes that are no UTF-8 are replaced."""
    try:
        return pa.array(contents, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([content.decode("utf-8", errors="replace") for content in contents], pa.string())


def read_text_files(rows: DataFrame, root: str) -> DataFrame:
    """``rows`` with the ``text`` of the file that each names in ``filename``, relative to ``root``.

    The task that holds a row opens its file, so no folder is listed.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(root)
        for batch in batches:
            start, size, texts = 0, 0, []
            for end, name in enumerate(batch["filename"].to_pylist(), 1):
                with filesystem.open_input_stream(f"{base}/{name}") as file:
                    texts.append(file.read())
                size += len(texts[-1])
                if size >= READ_BYTES or end == batch.num_rows:
                    part, column = batch.slice(start, end - start), _as_text(texts)
                    start, size, texts = end, 0, []
                    yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "text"])

    return rows.mapInArrow(read, rows.withColumn("text", F.lit(None).cast("string")).schema)


def _ledger(spark: SparkSession, layout: Layout, kind: str) -> DataFrame | None:
    ledger = read_if_exists(spark, layout.ledger, schema=LEDGER_SCHEMA)
    return None if ledger is None else ledger.where(F.col("kind") == kind)


def landed_index(spark: SparkSession, layout: Layout) -> DataFrame | None:
    """What has landed, one row per key: feed, doc_id, page, name, fetch_id, fetched_at, batch."""
    landed = _ledger(spark, layout, "landed")
    return None if landed is None else landed.select(*INDEX_COLUMNS, "batch")


def quarantine(spark: SparkSession, layout: Layout) -> DataFrame | None:
    """Fetch records that could not land, with their reason and the batch that saw them."""
    rejected = _ledger(spark, layout, "rejected")
    return None if rejected is None else rejected.select(*REJECTED_COLUMNS, "batch")


def next_batch(spark: SparkSession, layout: Layout) -> int:
    """The next landing batch number: one more than the largest in the ledger."""
    ledger = read_if_exists(spark, layout.ledger, schema=LEDGER_SCHEMA)
    if ledger is None:
        return 1
    top = ledger.agg(F.max("batch")).first()[0]
    return int(top or 0) + 1


VERDICT_COLUMNS = ["feed", "doc_id", "page", "fetch_id", "url", "fetched_at", "name", "document", "reason"]


def land(spark: SparkSession, layout: Layout, candidates: DataFrame, rejected: DataFrame | None = None,
         batch: int | None = None) -> DataFrame:
    """Land the candidate documents whose key has not landed yet; quarantine rejected fetches.

    ``candidates`` has one row per key: feed, doc_id, page, name, fetch_id, fetched_at and the
    Variant ``document``; ``rejected`` has fetch_id, feed, url and reason. Returns the batch's
    landed rows.
    """
    rows = candidates.select(
        "feed", "doc_id", "page", "fetch_id", F.lit(None).cast("string").alias("url"), "fetched_at", "name",
        "document", F.lit(None).cast("string").alias("reason"))
    if rejected is not None:
        rows = rows.unionByName(rejected.select(
            "feed", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("page"),
            "fetch_id", "url", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("variant").alias("document"), "reason"))
    return land_verdicts(spark, layout, rows, batch)


def land_verdicts(spark: SparkSession, layout: Layout, verdicts: DataFrame, batch: int | None = None) -> DataFrame:
    """Land winning fetches and quarantine rejected ones, given as one DataFrame of verdicts.

    ``verdicts`` has the columns of ``VERDICT_COLUMNS``: a row with a NULL ``reason`` is the
    winning fetch of its key, any other row a rejected fetch. Keys landed by an earlier batch,
    and rejected fetches quarantined by one, are left out. The verdicts flow through a single
    projection into one job (no split into branches, which would compute them twice).
    """
    batch = next_batch(spark, layout) if batch is None else batch
    rows = verdicts
    earlier_landed = landed_index(spark, layout)
    if earlier_landed is not None:
        # Rejected rows carry NULL keys and so never match.
        keys = earlier_landed.where(F.col("batch") != batch).select(*LANDED_KEY)
        rows = rows.join(keys, LANDED_KEY, "left_anti")
    earlier_rejected = quarantine(spark, layout)
    if earlier_rejected is not None:
        seen = earlier_rejected.where(F.col("batch") != batch).select(F.col("fetch_id").alias("_seen"))
        rows = rows.join(seen, (F.col("fetch_id") == F.col("_seen")) & F.col("reason").isNotNull(), "left_anti")
    landed = F.col("reason").isNull()
    ledger_rows = rows.select(
        F.when(landed, F.lit("landed")).otherwise(F.lit("rejected")).alias("kind"),
        *LEDGER_COLUMNS,
        F.when(landed, F.concat(F.col("feed"), F.lit(f"/batch={batch}"))).alias("folder"),
        F.when(landed, document_file_name("doc_id", "page")).alias("file_name"),
        F.when(landed, D.document_json(F.col("document"))).alias("text"),
    )
    # One job: the tasks that write a document's file emit its ledger row, rejected fetches
    # pass through the same tasks, and the ledger partition is committed only when every task
    # has finished, so a ledger batch always describes files that exist.
    written = written_text_files(ledger_rows, layout.landing, ["kind", *LEDGER_COLUMNS])
    written.write.mode("overwrite").partitionBy("kind").parquet(f"{layout.ledger}/batch={batch}")
    return landed_index(spark, layout).where(F.col("batch") == batch).select(*INDEX_COLUMNS)
