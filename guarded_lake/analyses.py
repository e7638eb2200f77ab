"""Registry of named analyses that a role can run against the lake."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from guarded_lake.errors import AccessDenied, ConfigError
from guarded_lake.lake import Lake
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.clinical import (
    chart,
    conditions,
    costs,
    measurements,
    stays,
    treatments,
)
from guarded_lake.plans.identity import resolution
from guarded_lake.plans.intake import integrity
from guarded_lake.plans.intake.reading import landed_records
from guarded_lake.plans.leaks import free_text, policy_gaps, tagging
from guarded_lake.plans.marts import reconciliation, trends
from guarded_lake.plans.models import cost, forecast, readmission, segments
from guarded_lake.plans.privacy import anonymity, noise, small_cells
from guarded_lake.plans.quality import (
    consistency,
    drift,
    missing_encounters,
    profile,
    senders,
    vocabulary,
)
from guarded_lake.policy import PrivacyLimits
from guarded_lake.records import Records


@dataclass(frozen=True)
class Analysis:
    """A computation paired with the least sensitive data source it can run on.

    Attributes:
        source: loads the input records. Defaults to the curated zone without decryption, with tokenized patient IDs.
        shows_phi: whether the result identifies patients or contains sensitive values, and so requires PHI access.
    """

    compute: Callable[[Records], DataFrame]
    source: Callable[[Lake], Records] = Lake.pseudonymous_records
    shows_phi: bool = False

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.compute).partition("\n")[0]

    @property
    def options(self) -> dict[str, Any]:
        """Configurable parameters, such as thresholds and periods, mapped to their defaults."""
        _, *parameters = inspect.signature(self.compute).parameters.values()
        return {parameter.name: parameter.default for parameter in parameters}

    def parse_options(self, settings: Iterable[str]) -> dict[str, Any]:
        """Options from texts such as 'year=2026' or 'scored_period=2026-01-01,2026-06-30'."""
        parsed = {}
        for setting in settings:
            name, _, raw_value = setting.partition("=")
            if name not in self.options:
                raise ConfigError(
                    f"unknown option {name!r}; this analysis has {list(self.options)}"
                )
            try:
                parsed[name] = _parse_option_value(self.options[name], raw_value)
            except ValueError as error:
                raise ConfigError(f"{name}: {error}") from error
        return parsed

    def run(self, gate: AccessGate, role: str, **options: Any) -> DataFrame:
        """Run the analysis as `role`, writing one audit entry per input table.

        Raises `AccessDenied` if the role cannot read a table or, for any role, if an option violates the privacy limits.
        """
        _validate_option_limits(gate.privacy, self.options | options)
        return self.compute(
            gate.guarded(role, self.source(gate.lake), self.shows_phi), **options
        )


def _validate_option_limits(limits: PrivacyLimits, options: Mapping[str, Any]) -> None:
    bounds = {
        "threshold": (limits.smallest_count, math.inf),
        "min_patients": (limits.smallest_count, math.inf),
        "min_size": (limits.smallest_group, math.inf),
        "epsilon": (math.ulp(0), limits.largest_epsilon),
    }
    for name, (min_value, max_value) in bounds.items():
        if name in options and not min_value <= options[name] <= max_value:
            raise AccessDenied(
                f"{name}={options[name]} is beyond the lake's privacy limits"
            )


def _parse_option_value(default: Any, raw_value: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _parse_option_value(default[0], part) for part in raw_value.split(",")
        )
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )


ANALYSES: Mapping[str, Analysis] = {
    # Clinical care
    "condition-cases": Analysis(trends.condition_cases),
    "prevalence-rates": Analysis(trends.prevalence_rates),
    "prescriptions-by-month": Analysis(trends.prescriptions_by_month),
    "comorbidities": Analysis(conditions.comorbidities),
    "visit-costs": Analysis(costs.visit_costs),
    "readmissions": Analysis(stays.readmissions),
    "census": Analysis(stays.census),
    "measurements": Analysis(measurements.standard_measurements),
    "measurement-ranges": Analysis(measurements.measurement_ranges),
    "episodes": Analysis(treatments.episodes, Lake.records, shows_phi=True),
    "pressure-before-prescription": Analysis(
        treatments.prescriptions_with_pressure, Lake.records, shows_phi=True
    ),
    "charts": Analysis(chart.patient_charts, Lake.records, shows_phi=True),
    # Models
    "expected-costs": Analysis(cost.expected_costs),
    "volume-forecast": Analysis(forecast.forecast_volume),
    "readmission-risks": Analysis(readmission.readmission_risks),
    "segments": Analysis(segments.segment_patients, Lake.records, shows_phi=True),
    # Disclosure control
    "publishable-prevalence": Analysis(small_cells.publishable_prevalence),
    "publishable-cases": Analysis(small_cells.publishable_monthly_cases),
    "private-volume": Analysis(noise.private_volume),
    "reidentification-risks": Analysis(anonymity.group_risks),
    "k-anonymous-patients": Analysis(anonymity.generalize),
    # Identifiers in plaintext columns
    "identifier-patterns": Analysis(free_text.pattern_hits, landed_records),
    "exposed-patients": Analysis(free_text.exposed_patients, landed_records),
    "unlisted-identifiers": Analysis(tagging.unlisted_identifiers, Lake.records),
    "identifying-columns": Analysis(policy_gaps.identifying_columns, Lake.records),
    "redacted-notes": Analysis(free_text.redact_notes, Lake.records),
    # Identity resolution
    "similar-patients": Analysis(
        resolution.similar_patients, Lake.records, shows_phi=True
    ),
    "identity-clusters": Analysis(
        resolution.identity_clusters, Lake.records, shows_phi=True
    ),
    # Data quality
    "broken-links": Analysis(consistency.broken_links),
    "lateness": Analysis(senders.lateness),
    "implausible-encounters": Analysis(
        consistency.implausible_encounters, Lake.records
    ),
    "description-variants": Analysis(vocabulary.description_variants, landed_records),
    "reference-repairs": Analysis(consistency.reference_repairs, landed_records),
    "column-profile": Analysis(profile.profile_columns, landed_records),
    "heavy-patients": Analysis(profile.heavy_patients, landed_records, shows_phi=True),
    "missing-value-drift": Analysis(drift.missing_value_drift, landed_records),
    "key-conflicts": Analysis(senders.key_conflicts, landed_records),
    "reject-recovery": Analysis(senders.reject_recovery, landed_records),
    "suggested-encounters": Analysis(
        missing_encounters.suggested_encounters, landed_records
    ),
    "rows-without-encounter": Analysis(
        missing_encounters.rows_without_encounter, landed_records, shows_phi=True
    ),
    "content-digests": Analysis(integrity.content_digests, landed_records),
    "mart-reconciliation": Analysis(reconciliation.reconcile_marts, landed_records),
}
