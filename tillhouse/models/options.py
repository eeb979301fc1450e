"""Configuration options that affect model output."""

from dataclasses import dataclass, replace
from datetime import date

from tillhouse.functions.prices import PriceParsingOptions

_PRICE_REPAIRS = ("free_as_zero", "strip_suffix")
REPAIRS = (
    *_PRICE_REPAIRS,
    "accept_iso_codes",
    "one_place_per_address",
    "link_unknown_product",
)


@dataclass(frozen=True)
class ModelOptions:
    """Model options. The defaults reproduce historically reported figures; each flag fixes a known issue."""

    prices: PriceParsingOptions = PriceParsingOptions()

    accept_iso_codes: bool = False
    """Accept an unmapped label such as ``GBP`` as an ISO code if any label maps to it, instead of defaulting to USD."""

    one_place_per_address: bool = False
    """Deduplicate the lookup to one location per IP address, so the join does not duplicate sales."""

    link_unknown_product: bool = False
    """Assign key -1 to the product dimension's unknown member, so sales of unknown products show its name."""

    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2030, 12, 31)
    """Exclusive end date of the date dimension."""

    def repairing(self, *repairs: str) -> "ModelOptions":
        """Return a copy of these options with the given :data:`REPAIRS` flags enabled."""
        price_options = replace(
            self.prices, **{name: True for name in repairs if name in _PRICE_REPAIRS}
        )
        return replace(
            self,
            prices=price_options,
            **{name: True for name in repairs if name not in _PRICE_REPAIRS}
        )
