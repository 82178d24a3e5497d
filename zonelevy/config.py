"""Configuration for levy layer rules and season dates."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date, datetime, time

# Areas below this threshold are digitizing noise, and areas within it of each other count as tied.
SLIVER_THRESHOLD = 0.01
# Maximum allowed difference between two area measurements of the same region.
AREA_TOLERANCE = 1.0

# Maximum field lengths accepted by the billing system.
FIELD_WIDTHS = {"pid": 8, "aan": 24, "code": 4}

# Parcel relation types. Each describes the role of the row's own pid.
CONDO_COMMON_PARCEL = "CONDO COMMON PARCEL"
CONDO_UNIT_PARCEL = "CONDO UNIT PARCEL"
INFANT_PARCEL = "INFANT PARCEL"

# Private road codes: R000, R010, ..., R210.
ROAD_CODES = tuple(f"R{number:03}" for number in range(0, 211, 10))
# Tax designations in ascending rank order: urban, suburban, rural.
DESIGNATION_RANKS = ("M010", "M020", "M030")
# Codes for the full and reduced fire-protection rates.
FULL_FIRE_RATE, REDUCED_FIRE_RATE = "M050", "M052"
# Codes whose boundaries are archived or no longer maintained.
ARCHIVED_CODES = ("A060", "A150", "M020")

RULES = ("dominant", "any", "majority")


@dataclass(frozen=True)
class Layer:
    """Rules for mapping one levy's zones to billed accounts.

    Attributes:
        name: the value of ``layer`` in the zones table.
        rule: how codes are assigned to a parcel: the single code with the largest overlap (``dominant``), every
            overlapping code (``any``) or every code that covers at least half of it (``majority``).
        codes: allowlist of codes to bill. If empty, all codes are billed.
        vintage: template for the description that a zone must match, with a ``{year}`` placeholder.
        condos: whether condo units inherit the codes of their common parcel.
        empty_accounts: whether to keep account numbers that are empty but not null.
        exemptions: whether to exclude exempt accounts.
        priority: codes in ascending rank order. If set, every row of an account is assigned that account's
            highest-ranked code.
    """

    name: str
    rule: str = "dominant"
    codes: tuple[str, ...] = ()
    vintage: str | None = None
    condos: bool = True
    empty_accounts: bool = False
    exemptions: bool = False
    priority: tuple[str, ...] = ()

    def __post_init__(self):
        if self.rule not in RULES:
            raise ValueError(
                f"Layer {self.name} has the rule {self.rule!r}; choose one of {RULES}."
            )


PRIVATE_ROADS = Layer(
    "priv_road", rule="any", codes=ROAD_CODES, condos=False, empty_accounts=True
)
ACTIVE_LAYERS = (
    Layer("bid"),
    Layer("comfac"),
    Layer("commercial"),
    Layer("active_trans"),
    Layer("stormwater"),
    Layer("transit", vintage="{year} Local Transit"),
    Layer("fire", exemptions=True),
    Layer("taxdes"),
    PRIVATE_ROADS,
)
RETIRED_LAYERS = (Layer("regtrans"),)


@dataclass(frozen=True)
class Season:
    """Parameters for one run. The defaults describe the current season.

    Attributes:
        snapshot_day: the date of the parcel fabric snapshot.
        tax_year: the year billed by the roll. One snapshot is retained per year.
        run_time: the timestamp written to each row of the roll.
        layers: the levy layers to process.
        boundary_day: the date on which zones must be in effect. Defaults to the snapshot date.
        vintage_year: the year in the description of annual zones. Defaults to the year of the boundary date.
        omitted_codes: zone codes to exclude.
        merge_repeats: whether to deduplicate identical rows of a final table so they are billed only once.
        earlier_runs: the dates of the previous two runs, oldest first, used by audits.
    """

    snapshot_day: date = date(2026, 7, 6)
    tax_year: int = 2026
    run_time: datetime = datetime(2026, 7, 6, 12)
    layers: tuple[Layer, ...] = ACTIVE_LAYERS
    boundary_day: date | None = None
    vintage_year: int | None = None
    omitted_codes: tuple[str, ...] = ()
    merge_repeats: bool = False
    earlier_runs: tuple[date, date] = (date(2025, 8, 11), date(2026, 1, 22))

    def __post_init__(self):
        if not self.layers or len(set(self.layer_names)) < len(self.layers):
            raise ValueError(
                f"A season needs at least one layer, and each only once; got {self.layer_names}."
            )

    @property
    def layer_names(self) -> tuple[str, ...]:
        return tuple(layer.name for layer in self.layers)

    @property
    def zone_day(self) -> date:
        """The effective date for zone boundaries."""
        return self.boundary_day or self.snapshot_day

    def vintage_of(self, layer: Layer) -> str | None:
        """Return the description that a layer's zones must match, or None if it has no annual zones."""
        return layer.vintage and layer.vintage.format(
            year=self.vintage_year or self.zone_day.year
        )

    def terms(self, layer: Layer, billing: bool) -> str:
        """Describe the parameters a layer's overlay depends on, plus those of its final table if ``billing`` is set."""
        zoning = f"zones of {self.zone_day}, vintage {self.vintage_of(layer)}, without {sorted(self.omitted_codes)}"
        return (
            f"{zoning}; {layer}, merge_repeats={self.merge_repeats}"
            if billing
            else zoning
        )

    def with_layers(self, *layers: str | Layer) -> "Season":
        """Return a copy with the given layers, each either a ``Layer`` or the name of a known layer."""
        known = {
            layer.name: layer
            for layer in (*ACTIVE_LAYERS, *RETIRED_LAYERS, *self.layers)
        }
        unknown = [
            layer for layer in layers if isinstance(layer, str) and layer not in known
        ]
        if unknown:
            raise ValueError(
                f"Unknown layers {unknown}; the known ones are {sorted(known)}."
            )
        return replace(
            self,
            layers=tuple(
                known[layer] if isinstance(layer, str) else layer for layer in layers
            ),
        )

    def single_code_layers(self) -> "Season":
        """Return a copy with only the ``dominant`` layers, which assign a single code per parcel."""
        return self.with_layers(
            *(layer for layer in self.layers if layer.rule == "dominant")
        )

    def with_account_priority(self) -> "Season":
        """Return a copy that applies each account's highest-ranked tax designation to all of its parcels."""
        overrides = {"taxdes": {"priority": DESIGNATION_RANKS}}
        return self.with_layers(
            *(replace(layer, **overrides.get(layer.name, {})) for layer in self.layers)
        )

    def following(
        self,
        snapshot_day: date | None = None,
        tax_year: int | None = None,
        run_time: datetime | None = None,
    ) -> "Season":
        """Return the next season with the same rules, defaulting to a January 1 snapshot and a noon run time."""
        tax_year = tax_year or self.tax_year + 1
        day = snapshot_day or date(tax_year, 1, 1)
        dates = {
            "snapshot_day": day,
            "tax_year": tax_year,
            "run_time": run_time or datetime.combine(day, time(12)),
        }
        earlier_runs = (self.earlier_runs[-1], self.snapshot_day)
        return replace(
            self,
            **dates,
            boundary_day=None,
            vintage_year=None,
            earlier_runs=earlier_runs,
        )

    def boundaries_of(self, boundary_day: date) -> "Season":
        """Return a copy that uses the zone boundaries in effect on ``boundary_day``."""
        return replace(self, boundary_day=boundary_day, vintage_year=None)

    @classmethod
    def load(cls, path: str | None = None, **overrides) -> "Season":
        """Load a season from a TOML file such as ``season.toml``. Keyword arguments take precedence.

        If ``snapshot_day`` is set, the defaults for ``tax_year`` and ``run_time`` are derived from it.
        """
        settings = {}
        if path:
            with open(path, "rb") as file:
                settings = tomllib.load(file)
        settings = _lists_to_tuples(settings | overrides)
        if day := settings.get("snapshot_day"):
            settings = {
                "tax_year": day.year,
                "run_time": datetime.combine(day, time(12)),
            } | settings
        known = {layer.name: layer for layer in (*ACTIVE_LAYERS, *RETIRED_LAYERS)}
        for name, layer_settings in settings.pop("layer", {}).items():
            known[name] = replace(
                known.get(name, Layer(name)), **_lists_to_tuples(layer_settings)
            )
        layer_names = settings.pop("layers", cls().layer_names)
        return cls(layers=tuple(known.values()), **settings).with_layers(*layer_names)


def _lists_to_tuples(settings: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in settings.items()
    }


CURRENT_SEASON = Season()
