"""Base class for transformers that are fitted on one DataFrame and applied to others."""

import json
from dataclasses import asdict, fields, is_dataclass
from typing import Self

from pyspark.sql import SparkSession

from riskspark.sources.outputs import Output


class Fitted:
    """Base class for frozen dataclasses whose fields are JSON values or nested fitted transformers.

    Fitting is a distributed aggregation that returns a few parameters. Transforming is a projection,
    so it supports both batch and streaming DataFrames. The JSON output is also meant to be read by auditors.
    """

    @classmethod
    def file_name(cls) -> str:
        return f"{cls.__name__}.json"

    def save(self, spark: SparkSession, output_path: str) -> Self:
        """Publish the fitted parameters as JSON in an output folder and return ``self``."""
        with Output(spark, output_path).edition("fit") as version:
            version.write_text(self.file_name(), self.to_json())
        return self

    @classmethod
    def load(cls, spark: SparkSession, output_path: str) -> Self:
        """Load the latest saved transformer of this class from an output folder."""
        return cls.from_json(Output(spark, output_path).read_text(cls.file_name()))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls._from_values(json.loads(text))

    @classmethod
    def _from_values(cls, values: dict) -> Self:
        nested_types = {
            field.name: field.type for field in fields(cls) if is_dataclass(field.type)
        }
        return cls(
            **{
                **values,
                **{
                    name: nested_cls._from_values(values[name])
                    for name, nested_cls in nested_types.items()
                },
            }
        )
