"""Run settings, loaded from a TOML file and environment variables and validated at startup."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from itertools import permutations
from typing import Any

ENV_PREFIX = "FILMLEDGER"
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
LOG_FORMATS = ("text", "json")
SPARK_LOG_LEVELS = ("OFF", "FATAL", "ERROR", "WARN", "INFO", "DEBUG", "TRACE")


class SettingsError(ValueError):
    """Raised when a setting is unknown, of the wrong type or out of range."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_one_of(name: str, value: str, allowed: tuple[str, ...]) -> None:
    _require(
        value in allowed, f"{name} must be one of {', '.join(allowed)}, not {value!r}"
    )


@dataclass(frozen=True)
class StorageSettings:
    """Table locations for each stage: local paths, or URLs that Spark can write to."""

    raw: str = "data/raw"
    cleaned: str = "data/cleaned"
    output: str = "data/output"

    def __post_init__(self) -> None:
        paths = {"raw": self.raw, "cleaned": self.cleaned, "output": self.output}
        for name, path in paths.items():
            _require(bool(path.strip()), f"storage.{name} must name a folder")
        for inner, outer in permutations(paths, 2):
            is_nested = (paths[inner].rstrip("/") + "/").startswith(
                paths[outer].rstrip("/") + "/"
            )
            _require(not is_nested, f"storage.{inner} must lie outside storage.{outer}")

    @classmethod
    def under(cls, base_dir: str) -> "StorageSettings":
        """Create settings with all three directories under ``base_dir``."""
        return cls(f"{base_dir}/raw", f"{base_dir}/cleaned", f"{base_dir}/output")


@dataclass(frozen=True)
class ServiceSettings:
    """Connection, retry and rate limit settings for the film service."""

    base_url: str = ""
    api_key: str = field(default="", repr=False)
    timeout_seconds: int = 10
    max_attempts: int = 3
    max_concurrent: int = 15
    rate_limit: int = 40
    rate_period_seconds: int = 10

    def __post_init__(self) -> None:
        for setting in fields(self):
            if setting.type is int:
                _require(
                    getattr(self, setting.name) > 0,
                    f"service.{setting.name} must be positive",
                )

    def require_access(self) -> None:
        """Validate the base URL and API key, which are only required for runs that fetch films."""
        is_http_url = self.base_url.startswith(("https://", "http://"))
        _require(
            is_http_url, "service.base_url must be an http(s) address to fetch films"
        )
        _require(bool(self.api_key), f"set {ENV_PREFIX}_SERVICE_API_KEY to fetch films")


@dataclass(frozen=True)
class RunSettings:
    """Initial film IDs to fetch, plus the output and logging options of a run."""

    film_ids: list = field(default_factory=list)
    store_raw: bool = True
    store_cleaned: bool = False
    board_length: int = 5
    log_level: str = "INFO"
    log_format: str = "text"

    def __post_init__(self) -> None:
        all_integers = all(type(film_id) is int for film_id in self.film_ids)
        _require(all_integers, "run.film_ids must be a list of whole numbers")
        _require(self.board_length > 0, "run.board_length must be positive")
        _require_one_of("run.log_level", self.log_level, LOG_LEVELS)
        _require_one_of("run.log_format", self.log_format, LOG_FORMATS)


@dataclass(frozen=True)
class SearchSettings:
    """Terms for the two searches in the analysis stage."""

    first_genre: str = "Science Fiction"
    second_genre: str = "Action"
    actor_in_genres: str = "Dorvan Kelmith"
    actor_with_director: str = "Ilvane Torquess"
    director: str = "Quillon Brazmere"


@dataclass(frozen=True)
class SparkSettings:
    """SparkSession options. Empty strings and 0 partitions fall back to the cluster defaults."""

    app_name: str = "filmledger"
    master: str = ""
    shuffle_partitions: int = 0
    checkpoint_dir: str = ""
    log_level: str = "WARN"

    def __post_init__(self) -> None:
        _require(
            self.shuffle_partitions >= 0,
            "spark.shuffle_partitions must not be negative",
        )
        _require_one_of("spark.log_level", self.log_level, SPARK_LOG_LEVELS)


@dataclass(frozen=True)
class Settings:
    """Top-level settings; each field maps to one section of the TOML file."""

    storage: StorageSettings = field(default_factory=StorageSettings)
    service: ServiceSettings = field(default_factory=ServiceSettings)
    run: RunSettings = field(default_factory=RunSettings)
    search: SearchSettings = field(default_factory=SearchSettings)
    spark: SparkSettings = field(default_factory=SparkSettings)


def load_settings(
    path: str | None = None, environ: Mapping[str, str] = os.environ
) -> Settings:
    """Load settings from a TOML file, with ``FILMLEDGER_<SECTION>_<KEY>`` environment overrides.

    Unknown sections and keys are rejected, so that a misspelled key cannot silently fall back to
    the default.
    """
    config = _read_toml(path) if path else {}
    section_types = {section.name: section.type for section in fields(Settings)}
    unknown_sections = sorted(config.keys() - section_types.keys())
    _require(not unknown_sections, f"unknown sections: {', '.join(unknown_sections)}")
    return Settings(
        **{
            name: _load_section(name, section_type, config.get(name, {}), environ)
            for name, section_type in section_types.items()
        }
    )


def _read_toml(path: str) -> dict[str, Any]:
    try:
        with open(path, "rb") as file:
            return tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error


def _load_section(
    name: str, section_type: type, file_values: Any, environ: Mapping[str, str]
) -> Any:
    _require(isinstance(file_values, dict), f"{name} must be a section")
    field_types = {setting.name: setting.type for setting in fields(section_type)}
    values = dict(file_values)
    for key, expected_type in field_types.items():
        env_value = environ.get(f"{ENV_PREFIX}_{name}_{key}".upper())
        if env_value is not None:
            values[key] = (
                env_value if expected_type is str else _parse_toml_value(env_value)
            )
    for key, value in values.items():
        _require(key in field_types, f"unknown setting {name}.{key}")
        _require(
            type(value) is field_types[key],
            f"{name}.{key} must be of type {field_types[key].__name__}",
        )
    return section_type(**values)


def _parse_toml_value(text: str) -> Any:
    """Parse a string as a TOML value, such as a number or boolean; return it as is if invalid."""
    try:
        return tomllib.loads(f"value = {text.lower()}")["value"]
    except tomllib.TOMLDecodeError:
        return text
