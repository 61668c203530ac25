"""Save and load fitted models so that other applications can use them without refitting.

A model is stored as a directory on any file system Spark can access. Executors write its tables, such
as n-gram counts and graph nodes, as Parquet. Its bounded-size fields go into a JSON metadata file,
which is written last and serves as the commit marker. Loading never executes stored code.
"""

from __future__ import annotations

import dataclasses
import itertools
from typing import Any

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoppulse import storage
from shoppulse.llm.katz import KatzModel
from shoppulse.llm.neighbours import GraphIndex
from shoppulse.llm.ngram_tables import Level, Lookup, WordCodes
from shoppulse.llm.quality import QualityModel
from shoppulse.llm.secret_scan import SecretModel
from shoppulse.llm.sharding import Node, ShardTree
from shoppulse.llm.toxicity import ToxicityModel
from shoppulse.sources.tables import read_table

Model = GraphIndex | KatzModel | QualityModel | SecretModel | ShardTree | ToxicityModel

_METADATA_FILE = "model.json"
_RECORD_TYPES = {
    record_type.__name__: record_type
    for record_type in (*Model.__args__, Level, Lookup, Node, WordCodes)
}


def _record_to_dict(record: Any) -> dict[str, Any]:
    if dataclasses.is_dataclass(record):
        return {
            field.name: getattr(record, field.name)
            for field in dataclasses.fields(record)
        }
    return record._asdict()


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new directory. Raise ``FileExistsError`` if ``path`` already exists."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    table_names = (f"table-{i}" for i in itertools.count())

    def serialize(obj: Any) -> Any:
        if type(obj) in _RECORD_TYPES.values():
            return {
                "record": type(obj).__name__,
                "fields": serialize(_record_to_dict(obj)),
            }
        match obj:
            case DataFrame():
                name = next(table_names)
                obj.write.parquet(f"{path}/{name}")
                return {"table": name, "schema": obj.schema.jsonValue()}
            case Broadcast():
                return {"broadcast": serialize(obj.value)}
            case pd.Index():
                return {"index": serialize(obj.to_numpy())}
            case np.ndarray():
                values = obj.ravel().tolist()
                return {"array": values, "type": obj.dtype.name, "shape": obj.shape}
            case dict():
                return {
                    "named": {name: serialize(value) for name, value in obj.items()}
                }
            case list() | tuple():
                return [*map(serialize, obj)]
        return obj

    storage.write_json_once(spark, f"{path}/{_METADATA_FILE}", serialize(model))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. Its tables are read lazily from ``path``."""

    def deserialize(data: Any) -> Any:
        match data:
            case {"record": name, "fields": fields}:
                return _RECORD_TYPES[name](**deserialize(fields))
            case {"table": name, "schema": schema}:
                return read_table(spark, f"{path}/{name}", StructType.fromJson(schema))
            case {"broadcast": value}:
                return spark.sparkContext.broadcast(deserialize(value))
            case {"index": values}:
                return pd.Index(deserialize(values))
            case {"array": values, "type": dtype, "shape": shape}:
                return np.array(values, dtype).reshape(shape)
            case {"named": values}:
                return {name: deserialize(value) for name, value in values.items()}
            case list():
                return [*map(deserialize, data)]
        return data

    metadata = storage.read_json(spark, f"{path}/{_METADATA_FILE}")
    if metadata is None:
        raise FileNotFoundError(f"{path} holds no complete model")
    return deserialize(metadata)
