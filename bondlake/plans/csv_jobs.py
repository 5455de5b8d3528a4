"""Jobs over the received quote CSV exports: scan, parse, validate, route, ingest, export.

The exports arrive as `csv_files` (one row per file) and `csv_lines` (one row
per line, raw bytes). All per-line work is column expressions; per-file facts
(declared encoding, header check, receive time) are joined in from one-row-per-
file tables.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.dates import date_to_epoch_ms, derive_update_time, format_dmy_date, parse_dmy_date
from bondlake.functions.numbers import format_decimal_comma
from bondlake.functions.pricing import reference_price
from bondlake.functions.text import decode_line, is_ascii, is_valid_utf8
from bondlake.operators import delta_load, routing
from bondlake.plans.refine_jobs import silver
from bondlake.schemas import (
    CSV_HEADER_LINE,
    DERIVED_STAMP_ANCHOR,
    DERIVED_STAMP_BASE_MS,
    CSV_SEPARATOR,
    CSV_TO_TABLE,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
    SOURCE_TABLES,
    topic_of_table,
)
from bondlake.session import run_folder
from bondlake.sources import bronze_json, csv_lines, jdbc, versions
from bondlake.sources.tables import read_table

# Source table receiving each family under the keyword rule.
TABLE_OF_FAMILY = {"ipca": "cotacoes_ipca", "pre": "cotacoes_pre"}


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_files")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines decoded as the ingest job decodes them (declared encoding, else detection)."""
    return csv_lines.data_lines(csv_lines.decode_lines(lines(spark, root), files(spark, root)))


def scanned(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.scan(ingest_lines(spark, root))


# --- parsing -------------------------------------------------------------------------------------


def csv_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight text columns per non-blank data line of every file with a valid header."""
    return scanned(spark, root)


def csv_encoding_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line decoded as UTF-8 when valid (byte-order mark dropped), else ISO-8859-1."""
    return lines(spark, root).select("file_name", "line_no", decode_line(F.col("line")).alias("text"))


def rename_columns_job(spark: SparkSession, root: str) -> DataFrame:
    mapping = {h.replace(" ", "_"): t for h, t in CSV_TO_TABLE.items()}
    return scanned(spark, root).withColumnsRenamed(mapping)


def parse_decimal_comma_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.parse_numbers(scanned(spark, root))


def parse_dmy_date_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.parse_dates(scanned(spark, root))


def date_to_epoch_ms_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = csv_lines.parse_dates(scanned(spark, root))
    return parsed.select(
        "file_name",
        "line_no",
        date_to_epoch_ms(F.col("Data_Vencimento")).alias("Data_Vencimento_ms"),
        date_to_epoch_ms(F.col("Data_Base")).alias("Data_Base_ms"),
    )


def derive_update_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible version stamps from the quote date, for lines whose quote date parses."""
    dated = scanned(spark, root).select("file_name", "line_no", parse_dmy_date(F.col("Data_Base")).alias("Data_Base"))
    return dated.filter(F.col("Data_Base").isNotNull()).select(
        "file_name",
        "line_no",
        "Data_Base",
        derive_update_time(F.col("Data_Base"), DERIVED_STAMP_BASE_MS, DERIVED_STAMP_ANCHOR).alias("dt_update"),
    )


def route_by_keyword_job(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_by_keyword(scanned(spark, root), "Tipo_Titulo").select("file_name", "line_no", "family")


def route_with_default_job(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_with_default(scanned(spark, root), "Tipo_Titulo").select("file_name", "line_no", "family")


def routing_rule_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return routing.routing_conflicts(scanned(spark, root))


# --- validation and quarantine ----------------------------------------------------------------------


def csv_file_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per received file: header check, detected versus declared encoding, line outcomes.

    Two passes over the lines: one reads only line 1 of each file for the
    header check; the other decodes every line once, tests its bytes, finds
    its rejection reason and feeds one partial aggregation per file.
    """
    f = files(spark, root)
    raw = lines(spark, root)
    declared = f.select("file_name", "declared_encoding")
    headers = csv_lines.file_headers(csv_lines.decode_lines(raw.filter(F.col("line_no") == 1), f))
    decoded = raw.join(declared, "file_name", "left").select(
        "file_name",
        "line_no",
        decode_line(F.col("line"), F.col("declared_encoding")).alias("text"),
        is_ascii(F.col("line")).alias("ascii"),
        is_valid_utf8(F.col("line")).alias("utf8"),
    )
    checked = (
        decoded.join(headers, "file_name", "left")
        .withColumn("header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))
        .withColumn("fields", F.split(F.col("text"), CSV_SEPARATOR, -1))
    )
    checked = checked.withColumn("reason", csv_lines.rejection_reason(checked))
    data = F.col("line_no") > 1
    per_file = checked.groupBy("file_name").agg(
        F.bool_and("ascii").alias("all_ascii"),
        F.bool_and("utf8").alias("all_utf8"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & (F.col("text") == "")).alias("blank_lines"),
        F.count_if(data & F.col("reason").isNull()).alias("loadable_lines"),
    )
    detected = (
        F.when(F.coalesce(F.col("all_ascii"), F.lit(True)), "ASCII")
        .when(F.col("all_utf8"), "UTF-8")
        .otherwise("ISO-8859-1")
    )
    out = (
        declared.join(headers, "file_name", "left")
        .join(per_file, "file_name", "left")
        .withColumn("detected_encoding", detected)
        .withColumn("header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))
        .fillna(0, ["data_lines", "blank_lines", "loadable_lines"])
    )
    mismatch = (
        F.col("declared_encoding").isNotNull()
        & (F.col("detected_encoding") != "ASCII")
        & (F.upper(F.col("declared_encoding")) != F.col("detected_encoding"))
    )
    return out.select(
        "file_name",
        "header_ok",
        "detected_encoding",
        mismatch.alias("encoding_mismatch"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("blank_lines").cast("long").alias("blank_lines"),
        F.col("loadable_lines").cast("long").alias("loadable_lines"),
        (F.col("data_lines") - F.col("blank_lines") - F.col("loadable_lines")).cast("long").alias("bad_lines"),
    )


def csv_line_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.quarantine(ingest_lines(spark, root))


# --- typed rows and loads ------------------------------------------------------------------------


def stamped_quotes(spark: SparkSession, root: str, load_time: Column | None = None) -> DataFrame:
    """Loadable lines as typed source rows stamped with their file's load time."""
    typed = csv_lines.typed_quotes(ingest_lines(spark, root))
    return csv_lines.stamp_loads(typed, files(spark, root), load_time)


def conform_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return stamped_quotes(spark, root).select("file_name", "line_no", *RECORD_COLUMNS)


def stamp_update_time_job(spark: SparkSession, root: str) -> DataFrame:
    return stamped_quotes(spark, root).select("file_name", "line_no", "dt_update")


def routed_source_rows(quotes: DataFrame) -> DataFrame:
    """Typed rows with their source table under the keyword rule (two rows for both keywords)."""
    routed = routing.route_by_keyword(quotes, "Tipo")
    table = F.when(F.col("family") == "ipca", TABLE_OF_FAMILY["ipca"]).otherwise(TABLE_OF_FAMILY["pre"])
    return routed.withColumn("source_table", table).drop("family")


def net_load(rows: DataFrame, file_table: DataFrame) -> tuple[DataFrame, bool]:
    """Rows that survive applying the files in (received_at, file_name) order.

    A replace file empties the tables, so only rows of the last replace file
    and of files after it remain; this is the same as loading file by file.
    Returns the rows and whether the tables must be emptied first. Only the
    position of the last replace file reaches the driver.
    """
    order = F.struct(F.unix_micros("received_at").alias("t"), F.col("file_name").alias("f"))
    last = file_table.filter(F.lower(F.col("load_mode")) == "replace").agg(F.max(order).alias("m")).first()["m"]
    if last is None:
        return rows, False
    kept = file_table.filter(order >= F.struct(F.lit(last["t"]).alias("t"), F.lit(last["f"]).alias("f"))).select("file_name")
    return rows.join(kept, "file_name", "left_semi"), True



def stage_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Decode and check every data line once, write those that cannot load to `<folder>/quarantine`, return all.

    A lost executor recomputes later steps from the staged lines rather than from the raw bytes.
    """
    checked = csv_lines.with_reason(ingest_lines(spark, root))
    checked.select("file_name", "line_no", "text", "fields", "header_ok", "reason").write.parquet(f"{folder}/lines")
    data = spark.read.parquet(f"{folder}/lines")
    csv_lines.quarantine(data).write.parquet(f"{folder}/quarantine")
    return data


def read_source_tables(spark: SparkSession, url: str) -> DataFrame:
    """Both source tables as they stand in the database."""
    frames = [jdbc.read_quotes(spark, url, t).select(F.lit(t).alias("source_table"), *RECORD_COLUMNS) for t in SOURCE_TABLES]
    return frames[0].unionByName(frames[1])


def csv_ingest_to_source_job(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Load the CSV files into the two source tables and return both tables read back.

    Lines failing to parse are quarantined with a reason; replace loads truncate
    the tables, keeping their declared definition; row counts are read back.
    """
    url = url or jdbc.private_url(spark, "ingest")
    folder = run_folder(spark, "csv_ingest")
    data = stage_lines(spark, root, folder)
    checks = data.groupBy("file_name").agg(F.bool_and("header_ok").alias("ok")).agg(
        F.count_if(F.col("ok")).alias("good"), F.count_if(~F.col("ok")).alias("bad")
    ).first()
    print(f"[ingest] headers of files with data lines: {checks['good']} valid, {checks['bad']} refused")
    file_table = files(spark, root)
    rows = routed_source_rows(csv_lines.stamp_loads(csv_lines.typed_quotes(data), file_table))
    kept, replace = net_load(rows, file_table)
    for table in SOURCE_TABLES:
        part = kept.filter(F.col("source_table") == table)
        jdbc.load_quotes(part, url, table, "replace" if replace else "append")
        print(f"[ingest] {table}: {jdbc.count_rows(spark, url, table)} rows")
    return read_source_tables(spark, url)


def csv_delta_load_job(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Load repeated full exports into the two source tables as changes only, and return both tables.

    Quotes whose values stay equal keep their stamp, so capture does not take them
    again. Given the `url` of a database with both tables, the files are applied to
    what these hold. The new tables and the counts per file are complete in the run
    folder before the database is touched, so a load that stopped can be repeated.
    """
    folder = run_folder(spark, "csv_delta_load")
    current = read_source_tables(spark, url) if url else None
    url = url or jdbc.private_url(spark, "delta")
    first_lines = csv_lines.decode_lines(lines(spark, root).filter(F.col("line_no") == 1), files(spark, root))
    turns = delta_load.file_turns(files(spark, root).join(csv_lines.file_headers(first_lines), "file_name"))
    quotes = routed_source_rows(csv_lines.typed_quotes(stage_lines(spark, root, folder)))
    delta_load.steps(quotes, turns, current).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    versions.publish_together({"tables": delta_load.final_tables(steps), "changes": delta_load.changes_per_file(steps, turns)}, folder)
    tables = versions.read_current(spark, folder, "tables")
    for table in SOURCE_TABLES:
        jdbc.load_quotes(tables.filter(F.col("source_table") == table), url, table, "replace")
    print(f"[delta load] quotes added, updated, unchanged and deleted per file are in {folder}/changes")
    return read_source_tables(spark, url)


def bronze_records_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Loadable CSV lines as Bronze records with a reproducible stamp and the default routing."""
    typed = csv_lines.typed_quotes(ingest_lines(spark, root))
    topic = F.when(F.col("Tipo").contains(routing.DEFAULT_MARKER), topic_of_table("cotacoes_ipca")).otherwise(
        topic_of_table("cotacoes_pre")
    )
    return typed.select(
        topic.alias("topic"),
        *PRICE_COLUMNS,
        date_to_epoch_ms(F.to_date("Data_Vencimento")).alias("Data_Vencimento"),
        date_to_epoch_ms(F.to_date("Data_Base")).alias("Data_Base"),
        "Tipo",
        derive_update_time(F.to_date("Data_Base"), DERIVED_STAMP_BASE_MS, DERIVED_STAMP_ANCHOR).alias("dt_update"),
    )


def land_csv_records(spark: SparkSession, root: str, bronze_root: str, topics: list[str], max_records: int) -> None:
    """Write the CSV files' records as Bronze JSON per topic.

    The lines are decoded and parsed once, into one staged folder per topic that
    the JSON files are then written from.
    """
    records = bronze_records_from_csv(spark, root)
    staged = run_folder(spark, "csv_records")
    records.write.partitionBy("topic").parquet(staged)
    bronze_json.write_topics(spark.read.schema(records.schema).parquet(staged), bronze_root, topics, max_records)


def offline_csv_to_bronze_job(spark: SparkSession, root: str, max_records: int = 100_000) -> DataFrame:
    """Convert the CSV files straight into Bronze JSON records per topic and read them back."""
    bronze_root = run_folder(spark, "offline_bronze")
    topics = [topic_of_table(t) for t in SOURCE_TABLES]
    land_csv_records(spark, root, bronze_root, topics, max_records)
    landed = bronze_json.read_topics(spark, bronze_root, topics)
    for row in landed.groupBy("topic").count().collect():
        print(f"[offline bronze] {row['topic']}: {row['count']} records")
    return landed


# --- exports ---------------------------------------------------------------------------------------


def quote_line(
    tipo: Column, maturity: Column, quote_date: Column, numbers: list[Column]
) -> Column:
    """One CSV line of the export dialect; nulls become empty fields."""
    fields = [tipo, format_dmy_date(maturity), format_dmy_date(quote_date)] + [format_decimal_comma(n) for n in numbers]
    return F.concat_ws(CSV_SEPARATOR, *[F.coalesce(f, F.lit("")) for f in fields])


def write_csv_lines(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write pre-formatted lines as CSV files with the header, ';' dialect, ISO-8859-1 and CR LF.

    The single column is named after the header line, so Spark's CSV writer
    puts the header at the top of every file; the writer's own separator is a
    control character that never occurs, so the formatted line is written
    verbatim without quoting; blank trimming, on by default when writing, is
    switched off so names keep their leading and trailing blanks. Characters outside ISO-8859-1 become '?'.
    """
    cols = [F.col("line").alias(CSV_HEADER_LINE)]
    if partition_by:
        cols.append(F.col(partition_by))
    writer = (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", "\r\n")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv_lines(spark: SparkSession, path: str, partition_by: str | None = None) -> DataFrame:
    """Read written export files back as (partition, line) text, header excluded."""
    df = (
        spark.read.schema(f"`{CSV_HEADER_LINE}` string" + (f", {partition_by} string" if partition_by else ""))
        .option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", "\r\n")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    line = F.col(f"`{CSV_HEADER_LINE}`").alias("line")
    return df.select(F.col(partition_by), line) if partition_by else df.select(line)


def csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write source rows as CSV in the source dialect, one folder per source table; read back."""
    path = run_folder(spark, "csv_sink")
    rows = read_table(spark, root, "source_quotes")
    out = rows.select(
        "source_table",
        quote_line(F.col("Tipo"), F.to_date("Data_Vencimento"), F.to_date("Data_Base"), [F.col(c) for c in PRICE_COLUMNS]).alias("line"),
    )
    write_csv_lines(out, path, "source_table")
    return read_csv_lines(spark, path, "source_table")


def business_days(end: Column, n: int) -> Column:
    """Array of the n latest Monday-to-Friday dates on or before `end`, latest first."""
    span = (n // 5 + 2) * 7
    days = F.sequence(end, F.date_sub(end, span), F.expr("INTERVAL -1 DAY"))
    weekdays = F.filter(days, lambda d: F.weekday(d) < 5)
    return F.slice(weekdays, 1, n)


def business_day_calendar(instruments: DataFrame, end: str = "2026-06-10", n: int = 60) -> DataFrame:
    """Each instrument expanded to its n latest weekdays up to `end`, day_index 1 the latest."""
    days = business_days(F.to_date(F.lit(end)), n)
    return instruments.select("instrument_id", F.posexplode(days).alias("pos", "Data_Base")).select(
        "instrument_id", "Data_Base", (F.col("pos") + 1).cast("int").alias("day_index")
    )


def business_day_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return business_day_calendar(read_table(spark, root, "instruments"))


def quote_prices_job(spark: SparkSession, root: str) -> DataFrame:
    inst = read_table(spark, root, "instruments")
    price = reference_price(F.col("Tipo"), F.col("Data_Vencimento"), F.col("TaxaReferencia"))
    return inst.select("instrument_id", price.alias("pu_ref"), price.alias("pu_base"))


def synthetic_quote_export_job(spark: SparkSession, root: str, end: str = "2026-06-10", n: int = 60) -> DataFrame:
    """Reference quotes of every priced bond over its last n weekdays, written and returned as CSV lines."""
    inst = read_table(spark, root, "instruments").filter(F.col("TaxaReferencia").isNotNull())
    price = reference_price(F.col("Tipo"), F.col("Data_Vencimento"), F.col("TaxaReferencia"))
    days = business_days(F.to_date(F.lit(end)), n)
    rows = inst.select("*", F.explode(days).alias("Data_Base")).withColumn("p", price)
    rate = F.col("TaxaReferencia")
    out = rows.select(
        "instrument_id",
        "Data_Base",
        quote_line(F.col("Tipo"), F.col("Data_Vencimento"), F.col("Data_Base"), [rate, rate, F.col("p"), F.col("p"), F.col("p")]).alias("line"),
    )
    write_csv_lines(out.select("line"), run_folder(spark, "synthetic_quote_export"))
    return out


def silver_csv_lines(silver_df: DataFrame) -> DataFrame:
    """Silver rows as (family, line) in the source CSV dialect."""
    return silver_df.select(
        "family",
        quote_line(F.col("Tipo"), F.col("Data_Vencimento"), F.col("Data_Base"), [F.col(c) for c in PRICE_COLUMNS]).alias("line"),
    )


def silver_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver back to the source CSV dialect, one folder per family, and return the lines.

    The files are ISO-8859-1, where a character outside that set becomes '?';
    the returned lines are the formatted text itself, so parsing a line back
    gives the Silver row's values.
    """
    path = run_folder(spark, "silver_csv_export")
    silver_csv_lines(silver(spark, root)).write.parquet(f"{path}/lines")
    lines_df = spark.read.parquet(f"{path}/lines")
    write_csv_lines(lines_df, f"{path}/csv", "family")
    return lines_df


def choose_sources(file_table: DataFrame, readable: DataFrame) -> DataFrame:
    """Per file, the first readable location: the primary, else a non-null fallback, else none.

    `readable` lists the locations that can be read (column `uri`); both checks
    are joins, so no location is probed from the driver one by one.
    """
    ok = readable.select(F.col("uri")).distinct()
    primary_ok = ok.select(F.col("uri").alias("primary_uri"), F.lit(True).alias("primary_ok"))
    fallback_ok = ok.select(F.col("uri").alias("fallback_uri"), F.lit(True).alias("fallback_ok"))
    joined = file_table.join(primary_ok, "primary_uri", "left").join(fallback_ok, "fallback_uri", "left")
    chosen = F.when(F.col("primary_ok"), F.col("primary_uri")).when(F.col("fallback_ok"), F.col("fallback_uri"))
    source = F.when(F.col("primary_ok"), "primary").when(F.col("fallback_ok"), "fallback").otherwise("none")
    return joined.select("file_name", chosen.alias("chosen_uri"), source.alias("source"))


def source_fallback_job(spark: SparkSession, root: str, readable: DataFrame | None = None) -> DataFrame:
    """Choose each file's location; by default every fallback copy is readable and no primary is.

    Files with no readable location are reported and skipped; the run fails
    only when no file can be read at all.
    """
    file_table = files(spark, root)
    if readable is None:
        readable = file_table.select(F.col("fallback_uri").alias("uri")).filter(F.col("uri").isNotNull())
    out = choose_sources(file_table, readable)
    if out.filter(F.col("source") != "none").isEmpty() and not file_table.isEmpty():
        raise RuntimeError("no received CSV file can be read from any location")
    skipped = out.filter(F.col("source") == "none").select("file_name")
    n_skipped = skipped.count()
    if n_skipped:
        sample = ", ".join(r[0] for r in skipped.limit(20).collect())
        print(f"[source] skipped {n_skipped} files without a readable location, such as: {sample}")
    return out
