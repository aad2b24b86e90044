"""Study run configuration, loaded from a TOML file with optional argument overrides."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path

from cohortloom.errors import PreconditionError
from cohortloom.selection.rules import KeepRule
from cohortloom.study import Demographics, Study

KEEP_RULES = ("ever_diagnosed", "still_active")


@dataclass(frozen=True)
class RunConfig:
    """Input paths, sampling criteria and per-stage output paths for a study run.

    The sample size is ``n_patients`` if set, otherwise ``pool_percent`` of the eligible patients (rounded up),
    otherwise 20% of all patients. A patient is eligible if a single row matches both ``demographics`` and all
    ``attribute_rules``. The export in ``reserve_dir`` is added only if too few patients are eligible. Stage directories
    default to subdirectories of ``output_dir``. ``multiline`` allows raw export records to span multiple lines. If
    ``export_dir`` is set, the extract is also published there in export format.
    """

    source_dir: str
    vocabulary_dir: str
    output_dir: str
    extract_dir: str | None = None
    model_dir: str | None = None
    results_dir: str | None = None
    reserve_dir: str | None = None
    n_patients: int | None = None
    pool_percent: int | None = None
    keep: str = "ever_diagnosed"
    attribute_rules: Sequence[KeepRule] = ()
    demographics: Demographics = Demographics()
    study: Study = field(default_factory=Study)
    multiline: bool | None = None
    export_dir: str | None = None

    def __post_init__(self):
        if self.keep not in KEEP_RULES:
            raise PreconditionError(
                f"keep must be one of {KEEP_RULES}, not {self.keep!r}"
            )
        for stage in ("extract", "model", "results"):
            if getattr(self, f"{stage}_dir") is None:
                object.__setattr__(self, f"{stage}_dir", f"{self.output_dir}/{stage}")


def read_settings(path: str | None, **overrides) -> dict:
    """Read the top-level settings from a TOML file and apply any ``overrides`` that are not None."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    settings |= {name: value for name, value in overrides.items() if value is not None}
    known_keys = {
        f.name for cls in (RunConfig, Demographics, Study) for f in fields(cls)
    }
    if unknown_keys := settings.keys() - (known_keys - {"demographics", "study"}):
        raise PreconditionError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
    return settings


def _select_dataclass_fields(cls: type, settings: dict) -> dict:
    return {f.name: settings[f.name] for f in fields(cls) if f.name in settings}


def parse_study(settings: dict) -> Study:
    return Study(**_select_dataclass_fields(Study, settings))


def parse_run_config(settings: dict) -> RunConfig:
    if missing := [
        name
        for name in ("source_dir", "vocabulary_dir", "output_dir")
        if name not in settings
    ]:
        raise PreconditionError(f"Missing settings: {', '.join(missing)}")
    demographics = Demographics(**_select_dataclass_fields(Demographics, settings))
    try:
        settings = settings | {
            "attribute_rules": [
                KeepRule(**rule) for rule in settings.get("attribute_rules", ())
            ]
        }
    except (TypeError, ValueError) as error:
        raise PreconditionError(
            f"An entry of attribute_rules is invalid: {error}"
        ) from error
    return RunConfig(
        **_select_dataclass_fields(RunConfig, settings),
        demographics=demographics,
        study=parse_study(settings),
    )
