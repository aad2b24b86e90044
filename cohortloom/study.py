"""Study configuration: disease, code lists, random seed and run date."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# The default study: SNOMED code of rheumatoid arthritis, SNOMED codes of its comorbidities, LOINC codes of
# its inflammation markers, and RxNorm ingredient names of its treatments by drug class.
RHEUMATOID_ARTHRITIS = "69896004"
COMORBIDITIES = {
    "Cardiovascular disease": "49601007",
    "Osteoporosis": "64859006",
    "Depressive disorder": "35489007",
    "Diabetes mellitus": "73211009",
}
CRP = "C-reactive protein"
MARKERS = {CRP: "1988-5", "Erythrocyte sedimentation rate": "4537-7"}
DMARD = "DMARD"
BIOLOGIC = "biologic"
DRUG_CLASSES = {
    DMARD: ("methotrexate", "hydroxychloroquine", "sulfasalazine", "leflunomide"),
    BIOLOGIC: (
        "adalimumab",
        "etanercept",
        "infliximab",
        "rituximab",
        "tocilizumab",
        "abatacept",
    ),
}


@dataclass(frozen=True)
class Study:
    """A study definition. Uses source codes and names because concept ids differ between vocabulary releases.

    ``as_of`` is the run date, used to calculate ages and as the end date for open records and follow-up.
    """

    disease_code: str = RHEUMATOID_ARTHRITIS
    comorbidities: Mapping[str, str] = field(default_factory=COMORBIDITIES.copy)
    markers: Mapping[str, str] = field(default_factory=MARKERS.copy)
    drug_classes: Mapping[str, Sequence[str]] = field(default_factory=DRUG_CLASSES.copy)
    seed: int = 20240101
    as_of: date = field(default_factory=date.today)


@dataclass(frozen=True)
class Demographics:
    """Demographic filters for the study population. None disables a filter; age bounds are inclusive."""

    state: str | None = None
    min_age: int | None = None
    max_age: int | None = None


# The built-in queries pin the run date to keep their results reproducible.
DEFAULT_STUDY = Study(as_of=date(2025, 1, 1))
DEFAULT_DEMOGRAPHICS = Demographics(state="Massachusetts", min_age=45, max_age=120)
