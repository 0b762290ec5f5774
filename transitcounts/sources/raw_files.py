"""Raw input files: X10 timetables, JSON count reports and CSV master data.

Each reader returns the table that the jobs read; `import_files` writes all
of them to one data folder.  File names match in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitcounts.named_files import Connect, connect, decoded_name, read_files
from transitcounts.session import table

VEHICLES_FILE, CLASSES_FILE = "vehicles.csv", "object_classes.csv"
# The byte values that Windows-1252 reads as printable characters and Latin-1 as control characters.
_CP1252_BYTES = [b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")]


def _windows_1252(line: Column) -> Column:
    latin = F.decode(line.cast("binary"), "ISO-8859-1")
    return F.translate(latin, bytes(_CP1252_BYTES).decode("latin-1"), bytes(_CP1252_BYTES).decode("cp1252"))


def read_x10_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(delivery_id, file_name, line_no, line) of all X10 files below `folder`, one sub-folder per delivery.

    Large files are read in blocks by several tasks; a line's number is its
    position in its block plus the lines of all blocks before.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[xX]10")
             .option("lineSep", "\n").text(folder))
    path = F.split(F.col("_metadata.file_path"), "/")
    block = ["delivery_id", "file_name", "_start"]
    lines = lines.select(
        decoded_name(decoded_name(F.element_at(path, -2))).alias("delivery_id"),  # Spark encodes paths once more
        decoded_name(decoded_name(F.element_at(path, -1))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace(_windows_1252(F.col("value")), r"\r\z", "").alias("line"))
    earlier = Window.partitionBy("delivery_id", "file_name").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    before = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.withColumn("_pos", F.row_number().over(Window.partitionBy(*block).orderBy("_id")))
    return numbered.join(before, block).select(
        "delivery_id", "file_name", (F.col("_before") + F.col("_pos")).cast("int").alias("line_no"), "line")


def read_report_folder(spark: SparkSession, folder: str, connect: Connect = connect) -> DataFrame:
    """(upload_guid, received_at, body) of all JSON files below `folder`, whatever their names start with.

    The file's name is the upload id, its modification time the time of receipt.
    """
    files = read_files(spark, folder, ".json", connect)
    name = decoded_name(F.element_at(F.split("path", "/"), -1))
    return files.select(F.regexp_replace(name, r"\.[^.]*$", "").alias("upload_guid"),
                        F.col("modified_at").alias("received_at"), F.col("content").cast("string").alias("body"))


def _find(spark: SparkSession, folder: str, name: str) -> str:
    """Path of the file called `name`, in any case, directly in `folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    for status in files:
        if status.getPath().getName().lower() == name:
            return status.getPath().toString()
    raise FileNotFoundError(f"{name} is missing in {folder}")


def read_master_list(spark: SparkSession, path: str, value: str) -> DataFrame:
    """(name, `value`) of a semicolon CSV file with a header line; an empty value is null."""
    rows = spark.read.csv(path, schema=f"name string, {value} string", sep=";", header=True, quote='"', escape='"',
                          multiLine=True, encoding="UTF-8")
    return rows.select(F.coalesce("name", F.lit("")).alias("name"), F.when(F.col(value) != "", F.col(value)).alias(value))


def import_files(spark: SparkSession, timetable_dir: str, report_dir: str, master_dir: str, data_dir: str) -> None:
    """Load all raw files into the tables of `data_dir`, replacing earlier ones.

    Both master-data files must be there before anything is written.
    """
    vehicles, classes = _find(spark, master_dir, VEHICLES_FILE), _find(spark, master_dir, CLASSES_FILE)
    tables = {
        "fleet_vehicles": read_master_list(spark, vehicles, "num_doors"),
        "object_classes": read_master_list(spark, classes, "description"),
        "x10_lines": read_x10_folder(spark, timetable_dir),
        "count_uploads": read_report_folder(spark, report_dir),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def imported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the imported tables with the file it came from, to compare with the sources."""
    def rows(name: str, kind: str, folder, file_name, record_no, text: str, value) -> DataFrame:
        return table(spark, data_dir, name).select(
            F.lit(kind).alias("kind"), folder.cast("string").alias("folder"), file_name.alias("file_name"),
            record_no.cast("int").alias("record_no"), F.col(text).alias("text"), value.cast("string").alias("value"))

    none = F.lit(None)
    return (rows("x10_lines", "timetable", F.col("delivery_id"), F.col("file_name"), F.col("line_no"), "line", none)
            .unionByName(rows("count_uploads", "report", none, F.concat("upload_guid", F.lit(".json")), F.lit(1),
                              "body", none))
            .unionByName(rows("fleet_vehicles", "vehicles", none, F.lit(VEHICLES_FILE), none, "name",
                              F.col("num_doors")))
            .unionByName(rows("object_classes", "object_classes", none, F.lit(CLASSES_FILE), none, "name",
                              F.col("description"))))
