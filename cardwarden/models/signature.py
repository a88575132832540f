"""Model signatures: input and output schemas, and input validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, isnull, lit, struct
from pyspark.sql.types import NumericType, StringType

from cardwarden.operators.columns import split_columns_by_type
from cardwarden.schema import MODEL_FEATURES

_ACCEPTED_TYPES = {"double": NumericType, "string": StringType}


class SignatureError(ValueError):
    """Raised when a model input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Signature:
    """A model's input and output column names and types. Inputs are ``double`` or ``string``."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str] = field(default_factory=lambda: {"predict": "boolean"})

    @property
    def numeric(self) -> list[str]:
        return [name for name, dtype in self.inputs.items() if dtype == "double"]

    @property
    def categorical(self) -> list[str]:
        return [name for name, dtype in self.inputs.items() if dtype == "string"]

    def check(self, df: DataFrame) -> dict[str, str]:
        """Return ``ok``, ``missing`` or ``wrong_type`` for each input. Extra columns and nulls are ignored."""
        types = {column.name: column.dataType for column in df.schema}

        def get_status(name: str) -> str:
            if name not in types:
                return "missing"
            return (
                "ok"
                if isinstance(types[name], _ACCEPTED_TYPES[self.inputs[name]])
                else "wrong_type"
            )

        return {name: get_status(name) for name in self.inputs}

    def require(self, df: DataFrame) -> None:
        """Raise ``SignatureError`` unless every input is ``ok``."""
        errors = [
            f"{name} ({status})"
            for name, status in self.check(df).items()
            if status != "ok"
        ]
        if errors:
            raise SignatureError(
                f"The model can't score this table: {', '.join(errors)}"
            )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per input with its status, its null count and whether the whole table passes validation."""
        statuses = self.check(df)

        def build_row(name: str) -> Column:
            null_count = (
                lit(None) if statuses[name] == "missing" else count_if(isnull(name))
            )
            return struct(
                lit(name).alias("input_name"),
                lit(self.inputs[name]).alias("expected_type"),
                lit(statuses[name]).alias("status"),
                null_count.cast("bigint").alias("n_null"),
            )

        accepted = lit(set(statuses.values()) == {"ok"}).alias("table_accepted")
        return df.agg(array(*map(build_row, statuses)).alias("inputs")).select(
            inline("inputs"), accepted
        )


def infer_signature(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> Signature:
    """Infer a signature from ``train``, typing numeric features as ``double`` and all others as ``string``."""
    numeric, categorical = split_columns_by_type(train, features)
    return Signature(
        {**dict.fromkeys(numeric, "double"), **dict.fromkeys(categorical, "string")}
    )
