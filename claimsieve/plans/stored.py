"""Jobs that write tables: scored claims, published reports, merged claims and exports.

Tables are published as versions (see publish.py): a rerun replaces what
readers see, so it leaves the same rows rather than twice as many, and no
stored file is ever removed. Jobs that commit in steps record each finished
step in a small manifest table, written after the step's data, so a restart
resumes after the last finished step and never repeats or skips one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.operators import changes, cleaning, evaluation, quality, reports, scoring, versions
from claimsieve.plans.publish import publish, read_current
from claimsieve.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA, SCORED_SCHEMA
from claimsieve.sources import claim_files, csv_files


def materialize_scored_claims(
    spark: SparkSession, claims: DataFrame, target: str, **thresholds
) -> DataFrame:
    """Score the whole table once, publish it at target, and return the stored table."""
    folder = publish(spark, scoring.score_claims(claims, **thresholds), target)
    return spark.read.schema(SCORED_SCHEMA).parquet(folder)


def score_and_publish_reports(
    spark: SparkSession,
    claims: DataFrame,
    target: str,
    employers: Sequence[str] = (),
    only_flagged: bool = False,
    **thresholds,
) -> DataFrame:
    """The dashboard job: score once, publish filtered reports and the unfiltered evaluation.

    thresholds are those of score_claims. Under target it writes scored_claims, then kpi_summary, category_summary,
    top_providers, amount_distribution and flagged_claims under the filters,
    and employer_options and evaluate_flags over the whole table. Every
    report reads the stored scores. Returns the published flagged_claims.
    """
    base = target.rstrip("/")
    scored = materialize_scored_claims(spark, claims, f"{base}/scored_claims", **thresholds)
    filtered = reports.filter_claims(scored, employers, only_flagged)
    published = {
        "kpi_summary": reports.kpi_summary(filtered),
        "category_summary": reports.category_summary(filtered),
        "top_providers": reports.top_providers(filtered),
        "amount_distribution": reports.amount_distribution(filtered),
        "flagged_claims": reports.flagged_claims(filtered),
        "employer_options": reports.employer_options(scored),
        "evaluate_flags": evaluation.evaluate_flags(scored),
    }
    for name, df in published.items():
        publish(spark, df, f"{base}/{name}")
    return read_current(spark, f"{base}/flagged_claims").orderBy(
        F.desc_nulls_last("claim_amount"), F.asc("claim_id")
    )


def export_claims_csv(spark: SparkSession, claims: DataFrame, target: str) -> DataFrame:
    """Publish claims as a folder of CSV files with a header and read them back typed."""
    folder = publish(spark, claims.select(*CLAIM_COLUMNS), target, "csv", csv_files.WRITE_OPTIONS)
    return csv_files.read_claims_csv(spark, folder)


def score_cleaned_claims(
    spark: SparkSession, claims: DataFrame, patients: DataFrame, costs: DataFrame, target: str
) -> DataFrame:
    """Publish the cleaned claims and score them, with all statistics over the cleaned table.

    They are stored first because scoring reads its input several times.
    """
    cleaned = cleaning.clean_claims(claims, patients, costs)
    return scoring.score_claims(_stored_claims(spark, cleaned, f"{target.rstrip('/')}/claims"))


def flag_changes_after_delivery(
    spark: SparkSession, claims: DataFrame, lines: DataFrame, target: str
) -> DataFrame:
    """Claims flagged differently once the valid lines of delivered files are merged.

    New claims move averages, fences and visit counts, so claims that no file
    mentions can change too. Both tables hold the latest version of each claim.
    They are read from one stored table, in which most claims are the same.
    """
    base = f"{target.rstrip('/')}/after"
    after = upsert_claim_files_into_claims(spark, claims, lines, base)
    before = versions.claims_before_merge(read_current(spark, f"{base}/claims"))
    return changes.flag_changes(scoring.score_claims(before), scoring.score_claims(after))


def _stored_claims(spark: SparkSession, claims: DataFrame, target: str) -> DataFrame:
    return spark.read.schema(CLAIMS_SCHEMA).parquet(publish(spark, claims, target))


_FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _done_files(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(_FILES_SCHEMA).parquet(f"{base}/merged_files")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def upsert_claim_files_into_claims(
    spark: SparkSession, claims: DataFrame, lines: DataFrame, target: str
) -> DataFrame:
    """Merge the valid rows of delivered files into claims and publish the merged table.

    Every claim keeps its latest version. The merged table is published as a
    new version only once fully written, so a stop never leaves a partial
    merge in view, and rerunning with the same files gives the same table.
    The stored table also keeps the rows that the files replaced.
    """
    merged = versions.merge_keeping_replaced(quality.dedupe_claims(claims), claim_files.ingest_claim_files(lines))
    folder = publish(spark, merged, f"{target.rstrip('/')}/claims")
    return spark.read.parquet(folder).select(*CLAIM_COLUMNS)


def incremental_score_upsert(
    spark: SparkSession,
    claims: DataFrame,
    lines: DataFrame,
    target: str,
    batches: Iterable[Sequence[str]],
) -> DataFrame:
    """Merge delivered files batch by batch and keep the published scores current.

    batches lists the file names of each batch in arrival order. Of each batch
    exactly the files not merged before are merged, and the whole merged table
    is rescored, because every rule's statistics are table-wide. The rows of
    claims are merged with the first batch, and again only once they changed. Files are recorded as merged after the
    results are published; a batch stopped before that is merged again, which
    changes nothing. Rejected lines of all files are published as rejects.
    Returns the published scores.
    """
    parts = (lines.where(F.col("file_name").isin(sorted(set(batch)))) for batch in batches)
    return _merge_and_score(spark, claims, parts, target.rstrip("/"))


def _merge_and_score(
    spark: SparkSession, claims: DataFrame, parts: Iterable[DataFrame], base: str
) -> DataFrame:
    contents = _contents(claims)
    # Merging the same claims again would change nothing, so they are left out once they are in.
    news = None if _is_recorded(spark, contents, f"{base}/merged_tables") else claims
    for lines in parts:
        done = _done_files(spark, base)
        fresh = lines if done is None else lines.join(done.distinct(), "file_name", "left_anti")
        if not fresh.isEmpty():
            _merge_batch(spark, news, fresh, base)
            if news is not None:
                _record(spark, contents, f"{base}/merged_tables")
                news = None
    if news is not None:
        _merge_batch(spark, claims, None, base)
        _record(spark, contents, f"{base}/merged_tables")
    return read_current(spark, f"{base}/scored", SCORED_SCHEMA)


_CONTENTS_SCHEMA = "rows long, hashes decimal(38,0), other_hashes decimal(38,0)"


def _contents(claims: DataFrame) -> tuple:
    """The number of rows and two sums of row hashes: equal for equal rows in any order."""
    hashes = (F.sum(F.xxhash64(F.lit(seed), *CLAIM_COLUMNS).cast("decimal(20,0)")) for seed in (0, 1))
    total = (F.coalesce(h, F.lit(0)).cast("decimal(38,0)") for h in hashes)
    return tuple(claims.agg(F.count("*"), *total).first())


def _record(spark: SparkSession, contents: tuple, path: str) -> None:
    spark.createDataFrame([contents], _CONTENTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _is_recorded(spark: SparkSession, contents: tuple, path: str) -> bool:
    try:
        recorded = spark.read.schema(_CONTENTS_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
    rows, hashes, other_hashes = contents
    same = (F.col("rows") == rows) & (F.col("hashes") == hashes) & (F.col("other_hashes") == other_hashes)
    return not recorded.where(same).isEmpty()


def _merge_batch(spark: SparkSession, claims: DataFrame | None, lines: DataFrame | None, base: str) -> None:
    """Merge new rows of claims and the lines of new files, whichever are given, into the published tables."""
    known = versions.as_versions(claims, None if lines is None else claim_files.ingest_claim_files(lines))
    try:
        known = known.unionByName(versions.as_versions(read_current(spark, f"{base}/claims")))
    except FileNotFoundError:
        pass
    stored_claims = spark.read.parquet(publish(spark, versions.latest_versions(known), f"{base}/claims"))
    publish(spark, scoring.score_claims(stored_claims.select(*CLAIM_COLUMNS)), f"{base}/scored")
    if lines is None:
        return
    names = lines.select("file_name").distinct()
    rejects = claim_files.claim_line_rejects(lines)
    try:
        earlier = read_current(spark, f"{base}/rejects").join(names, "file_name", "left_anti")
        rejects = rejects.unionByName(earlier)
    except FileNotFoundError:
        pass
    publish(spark, rejects, f"{base}/rejects")
    names.write.mode("append").parquet(f"{base}/merged_files")


def delivery_folder(file_name):
    """The folder part of a delivered file's name, '' for a bare name."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def incremental_score_upsert_by_folder(
    spark: SparkSession, claims: DataFrame, lines: DataFrame, target: str
) -> DataFrame:
    """incremental_score_upsert with one batch per delivery folder, in folder order.

    Only the distinct folder names reach the driver; each batch selects its
    files by folder on the cluster.
    """
    folders = [
        r[0]
        for r in lines.select(delivery_folder(F.col("file_name")).alias("_folder"))
        .distinct()
        .orderBy("_folder")
        .collect()
    ]
    parts = (lines.where(delivery_folder(F.col("file_name")) == F.lit(folder)) for folder in folders)
    return _merge_and_score(spark, claims, parts, target.rstrip("/"))


_LINES_SCHEMA = T.StructType(
    [
        *CLAIMS_SCHEMA.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("repaired_columns", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def _append_lines(rows: DataFrame, target: str) -> None:
    """Append rows to the table of handled lines; columns they lack are null."""
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in _LINES_SCHEMA]
    rows.select(*columns).write.mode("append").partitionBy("outcome").parquet(target)


def _handled_lines(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(_LINES_SCHEMA).parquet(target)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _LINES_SCHEMA)
        raise


def append_claim_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Add delivered lines to the table at target, valid ones typed and rejected ones with their reason.

    The table has a folder per outcome: loaded, rejected and repaired. Each
    line is parsed and written once. Lines whose (file_name, line_no) is
    already there are left out, so a rerun over the same or overlapping files,
    also after a stop, loads nothing twice. Returns the loaded claims.
    """
    keys = ["file_name", "line_no"]
    fresh = lines.join(_handled_lines(spark, target).select(*keys), keys, "left_anti")
    classified = claim_files.classify_lines(fresh)
    rejected = F.col("reason").isNotNull()
    _append_lines(
        classified.select(
            *[F.when(~rejected, F.col(c)).alias(c) for c in CLAIM_COLUMNS],
            *keys,
            F.when(rejected, F.col("line")).alias("line"),
            "reason",
            F.when(rejected, "rejected").otherwise("loaded").alias("outcome"),
        ),
        target,
    )
    return loaded_claims(spark, target)


def loaded_claims(spark: SparkSession, target: str) -> DataFrame:
    """The claims loaded from delivered files so far, repaired ones included, with their file and line."""
    return _handled_lines(spark, target).where("outcome in ('loaded', 'repaired')").select(*CLAIM_COLUMNS, "file_name", "line_no")


def recover_rejected_claim_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load the rejected lines that can be repaired; returns all repaired rows.

    target is the table of append_claim_files, and lines that it lacks are
    added first. A rerun adds nothing twice. Lines beyond repair stay in
    quarantine: see quarantined_lines.
    """
    append_claim_files(spark, lines, target)
    found = claim_files.recover_rejected_claim_lines(lines)
    fresh = found.join(quarantined_lines(spark, target).select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    _append_lines(fresh.withColumn("outcome", F.lit("repaired")), target)
    return _handled_lines(spark, target).where("outcome = 'repaired'").select(*found.columns)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines still in quarantine, with their reason: all rejected ones but those repaired since."""
    handled = _handled_lines(spark, target)
    repaired = handled.where("outcome = 'repaired'").select("file_name", "line_no")
    rejected = handled.where("outcome = 'rejected'").select("file_name", "line_no", "line", "reason")
    return rejected.join(repaired, ["file_name", "line_no"], "left_anti")
