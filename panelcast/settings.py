"""Calendar settings and business thresholds shared by the jobs."""

from dataclasses import dataclass

SEED = 2020


@dataclass(frozen=True)
class Settings:
    """Job settings. A *block* is a zero-based month index starting at January of ``base_year``.

    Attributes:
        base_year: Calendar year of block 0.
        last_block: Last month of history. Its rows are scored to forecast the following month.
        validation_blocks: Number of months before ``last_block`` held out for validation.
        max_units: Maximum valid monthly units for a shop-item pair; also the upper bound on forecasts.
        max_price: Maximum valid sum of a month's record prices.
        lags: Number of monthly lag features. Training starts at the first block that has all of them.
        window: Rolling window size in months, including the current month.
    """

    base_year: int = 2013
    last_block: int = 33
    validation_blocks: int = 5
    max_units: float = 20.0
    max_price: float = 400000.0
    lags: int = 3
    window: int = 3

    def __post_init__(self) -> None:
        for name in ("validation_blocks", "lags", "window"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.last_block < 0:
            raise ValueError("last_block must not be negative")

    @property
    def first_train_block(self) -> int:
        return self.lags

    @property
    def first_validation_block(self) -> int:
        return self.last_block - self.validation_blocks

    @property
    def lookback(self) -> int:
        """Number of preceding months needed to compute a row's features."""
        return max(self.lags, self.window - 1)


DEFAULTS = Settings()
