"""Scoring price windows with a network that was trained elsewhere and saved as an ONNX file."""

from __future__ import annotations

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.features import TARGET_LOOKBACK, minmax_scale, target_sequences

# A network travels whole to every task that scores with it; a larger file is refused.
LARGEST_NETWORK = 512 << 20


def load_network(spark: SparkSession, path: str, inputs: int = TARGET_LOOKBACK) -> bytes:
    """Read the network at ``path``, on any file system Spark reaches; it must take ``inputs`` values and return one."""
    import onnxruntime

    found = spark.read.format("binaryFile").load(path)
    size = found.agg(F.sum("length")).first()[0]
    if size > LARGEST_NETWORK:
        raise ValueError(f"the network at {path} has {size} bytes, more than {LARGEST_NETWORK}")
    network = bytes(found.select("content").first()[0])
    session = onnxruntime.InferenceSession(network, providers=["CPUExecutionProvider"])
    shapes = [[v.shape[1:] for v in side] for side in (session.get_inputs(), session.get_outputs())]
    if shapes[0] != [[inputs]] or shapes[1] not in ([[1]], [[]]):
        raise ValueError(f"the network at {path} maps {shapes[0]} to {shapes[1]}, not {inputs} values to one")
    return network


def score_windows(windows: DataFrame, network: bytes, column: str = "x", inputs: int = TARGET_LOOKBACK,
                  batch: int = 4096) -> DataFrame:
    """Add ``output``, the network's value for the window in ``column``; each window is scored on its own."""
    shared = windows.sparkSession.sparkContext.broadcast(network)

    def open_network():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark runs one task per core already
        session = onnxruntime.InferenceSession(shared.value, options, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name
        return lambda values: session.run(None, {name: values.astype("float32")})[0].reshape(-1)

    score = predict_batch_udf(open_network, return_type=T.FloatType(), batch_size=batch, input_tensor_shapes=[[inputs]])
    return windows.withColumn("output", score(F.col(column).cast("array<float>")).cast("double"))


def forecast_closes(bars: DataFrame, network: bytes) -> DataFrame:
    """The network's forecast of every close from the 60 scaled closes before it, in price units."""
    windows = score_windows(target_sequences(minmax_scale(bars), keep=("lo", "hi")), network)
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return windows.select("symbol", "date", "is_test", (F.col("y") * span + F.col("lo")).alias("close"),
                          (F.col("output") * span + F.col("lo")).alias("predicted_close"))
