"""Save and load trained models as JSON, so that they can be reused across runs."""

from __future__ import annotations

import base64
import json
import zlib
from typing import Any, TypeVar, get_args

import numpy as np
from pyspark.sql import SparkSession

from keywarden.llm.label_model import LabelModel
from keywarden.llm.language import LanguageFilters
from keywarden.llm.secret_scan import SecretModel
from keywarden.llm.toxicity import ToxicityModel, Voter
from keywarden.sources.filesystem import Folder

Model = LanguageFilters | SecretModel | ToxicityModel
Kind = TypeVar("Kind", bound=Model)

_MODEL_FILENAME = "model.json"
_CLASS_REGISTRY = {cls.__name__: cls for cls in (*get_args(Model), LabelModel, Voter)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a folder on any Spark-accessible file system. Fail if it already has one."""
    folder = Folder(spark, path)
    if _MODEL_FILENAME in folder:
        raise FileExistsError(f"{path} already holds a model")
    folder.write_text(_MODEL_FILENAME, json.dumps(model, default=_encoded))


def load_model(spark: SparkSession, path: str, model_cls: type[Kind]) -> Kind:
    """Load a model from a folder. Only load trusted models: a ``SecretModel``'s trees are SQL."""
    model = json.loads(
        Folder(spark, path).read_text(_MODEL_FILENAME), object_hook=_decoded
    )
    if not isinstance(model, model_cls):
        raise TypeError(
            f"{path} holds a {type(model).__name__}, not a {model_cls.__name__}"
        )
    return model


def _encoded(value: Any) -> dict[str, Any]:
    if isinstance(value, np.ndarray):
        content = base64.b64encode(zlib.compress(value.tobytes())).decode()
        return {"@array": content, "dtype": value.dtype.str, "shape": value.shape}
    return {"@class": type(value).__name__, **vars(value)}


def _decoded(fields: dict[str, Any]) -> Any:
    if "@array" in fields:
        content = zlib.decompress(base64.b64decode(fields["@array"]))
        return np.frombuffer(content, fields["dtype"]).reshape(fields["shape"])
    if "@class" in fields:
        cls = _CLASS_REGISTRY[fields.pop("@class")]
        tuples = {
            name: tuple(value)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        return cls(**fields | tuples)
    return fields
