"""Read and write key-value records in Hadoop file formats (SequenceFile by default).

Spark exposes these formats only through RDDs, and PySpark RDDs would pickle every record through a Python worker.
This module applies the same converters directly to the JVM RDD, so records never leave the JVM.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SEQUENCE_FILE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
SEQUENCE_FILE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT_RECORD_SCHEMA = "record_key string, record_value string"

# Maps each column type to its Hadoop Writable class and Spark encoder name.
_WRITABLE_TYPES = {
    "string": ("Text", "STRING"),
    "binary": ("BytesWritable", "BINARY"),
    "boolean": ("BooleanWritable", "BOOLEAN"),
    "int": ("IntWritable", "INT"),
    "bigint": ("LongWritable", "LONG"),
    "float": ("FloatWritable", "FLOAT"),
    "double": ("DoubleWritable", "DOUBLE"),
}


def write_key_values(
    df: DataFrame, folder: str, output_format: str = SEQUENCE_FILE_OUTPUT
) -> None:
    """Write two non-null columns (key, value) to a new folder, one file per partition.

    Column types determine the Hadoop classes, e.g. ``LongWritable`` for ``bigint``, ``BytesWritable`` for ``binary``.
    """
    spark = df.sparkSession
    encoder, key_class, value_class = _resolve_java_types(spark, df.schema)
    python_api = spark._jvm.org.apache.spark.api.python
    converter = python_api.JavaToWritableConverter()
    pair_rdd = python_api.PythonHadoopUtil.convertRDD(
        getattr(df._jdf, "as")(encoder).rdd(), converter, converter
    )
    spark._jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        pair_rdd.toJavaRDD()
    ).saveAsNewAPIHadoopFile(
        folder, key_class, value_class, _load_java_class(spark, output_format)
    )


def read_key_values(
    spark: SparkSession,
    folder: str,
    input_format: str = SEQUENCE_FILE_INPUT,
    schema: str = TEXT_RECORD_SCHEMA,
) -> DataFrame:
    """Read key-value records into a DataFrame with the given ``schema``. Large files are split across tasks.

    No casting is applied: reading the records fails if the stored types do not match the schema.
    """
    struct_type = StructType.fromDDL(schema)
    encoder, key_class, value_class = _resolve_java_types(spark, struct_type)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_rdd = spark._jsc.newAPIHadoopFile(
        folder,
        _load_java_class(spark, input_format),
        key_class,
        value_class,
        hadoop_conf,
    )
    python_api = spark._jvm.org.apache.spark.api.python
    converter = python_api.WritableToJavaConverter(
        spark._jsc.broadcast(
            spark._jvm.org.apache.spark.util.SerializableConfiguration(hadoop_conf)
        )
    )
    pair_rdd = python_api.PythonHadoopUtil.convertRDD(
        hadoop_rdd.rdd(), converter, converter
    )
    return DataFrame(
        spark._jsparkSession.createDataset(pair_rdd, encoder).toDF(), spark
    ).toDF(*struct_type.names)


def _resolve_java_types(
    spark: SparkSession, schema: StructType
) -> tuple[JavaObject, ...]:
    """Return the tuple encoder and the Hadoop key and value classes for a two-column schema."""
    type_names = [field.dataType.simpleString() for field in schema]
    if len(type_names) != 2 or not _WRITABLE_TYPES.keys() >= set(type_names):
        raise ValueError(
            f"A record is a key and a value, each one of {', '.join(_WRITABLE_TYPES)}; not {', '.join(type_names)}."
        )
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(
        *(getattr(encoders, _WRITABLE_TYPES[name][1])() for name in type_names)
    )
    return encoder, *(
        _load_java_class(spark, f"org.apache.hadoop.io.{_WRITABLE_TYPES[name][0]}")
        for name in type_names
    )


def _load_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    return spark._jvm.py4j.reflection.ReflectionUtil.classForName(class_name)
