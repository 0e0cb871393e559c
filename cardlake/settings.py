"""Job settings and quality rules, with defaults that give the standard curation.

Rules arrive as a plain nested mapping (for instance parsed from a YAML or
JSON file by the caller) and become frozen dataclasses that the operators
turn into column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from cardlake.functions.timeparts import DEFAULT_PERIOD_FALLBACK, DEFAULT_PERIODS

SUPPORTED_OUTLIER_METHODS = ("zscore",)

DEFAULT_CRITICAL = ("cc_num", "amt", "is_fraud")
# Replacement values for missing non-critical fields.
DEFAULT_FILLS = MappingProxyType({
    "merchant": "Desconhecido",
    "city": "Não informado",
    "state": "Não informado",
    "lat": 0.0,
    "long": 0.0,
    "merch_lat": 0.0,
    "merch_long": 0.0,
})
DEFAULT_CATEGORY = "desconhecido"


@dataclass(frozen=True)
class OutlierRule:
    method: str = "zscore"
    threshold: float = 3.0

    def __post_init__(self) -> None:
        if self.method not in SUPPORTED_OUTLIER_METHODS:
            raise ValueError(
                f"unknown outlier method {self.method!r}; supported: {SUPPORTED_OUTLIER_METHODS}"
            )


@dataclass(frozen=True)
class QualityRules:
    critical: tuple[str, ...] = DEFAULT_CRITICAL
    fills: Mapping[str, object] = field(default_factory=lambda: dict(DEFAULT_FILLS))
    outliers: Mapping[str, OutlierRule] = field(
        default_factory=lambda: {"amt": OutlierRule("zscore", 3.0)}
    )
    high_value_threshold: float = 10000.0
    fast_transaction_seconds: int = 10
    multi_state_check: bool = True
    impossible_travel_check: bool = False
    drop_duplicates: bool = True
    period_mapping: Mapping[str, tuple[int, ...]] = field(
        default_factory=lambda: dict(DEFAULT_PERIODS)
    )
    period_fallback: str = DEFAULT_PERIOD_FALLBACK

    @classmethod
    def from_mapping(cls, rules: Mapping) -> "QualityRules":
        """Build from the nested layout ``{"validation": {"missing_values": ..., ...}}``."""
        v = rules.get("validation", rules)
        missing = v.get("missing_values", {})
        fraud = v.get("fraud_detection", {})
        outliers = {
            col: OutlierRule(spec.get("method", "zscore"), float(spec.get("threshold", 3)))
            for col, spec in v.get("outlier_detection", {"amt": {}}).items()
        }
        mapping = v.get("transaction_period_mapping")
        return cls(
            critical=tuple(missing.get("critical", DEFAULT_CRITICAL)),
            fills=dict(missing.get("non_critical", DEFAULT_FILLS)),
            outliers=outliers,
            high_value_threshold=float(fraud.get("high_value_threshold", 10000)),
            fast_transaction_seconds=int(fraud.get("fast_transaction_time", 10)),
            multi_state_check=bool(fraud.get("multi_state_check", True)),
            impossible_travel_check=bool(fraud.get("impossible_travel_check", False)),
            drop_duplicates=bool(v.get("duplicates", {}).get("check", True)),
            period_mapping={k: tuple(h) for k, h in mapping.items()} if mapping else dict(DEFAULT_PERIODS),
        )


@dataclass(frozen=True)
class JobSettings:
    """Where the job reads and writes, and how it writes.

    ``raw_format`` is ``"csv"`` for a folder of pipe-delimited exports with a
    header, or ``"parquet"`` for an export already landed as text Parquet.
    """

    raw_path: str
    output_path: str
    raw_format: str = "csv"
    separator: str = "|"
    partition_keys: tuple[str, ...] = ("category",)
    use_z_score_filter: bool = True
    compression: str = "snappy"
    quarantine_path: str | None = None

    @classmethod
    def from_mapping(cls, config: Mapping, **overrides) -> "JobSettings":
        values = dict(
            raw_path=config["raw_data_path"],
            output_path=config["optimized_data_path"],
            raw_format=config.get("raw_format", "csv"),
            partition_keys=tuple(config.get("partition_keys", ("category",))),
            use_z_score_filter=bool(config.get("use_z_score_filter", True)),
            compression=config.get("compression", "snappy"),
        )
        values.update(overrides)
        return cls(**values)
