"""Map month blocks to calendar fields and to train, validation and scoring splits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, when

from panelcast.columns import BLOCK
from panelcast.settings import Settings

TRAIN = "train"
VALIDATION = "validation"
SCORING = "scoring"


def calendar_columns(settings: Settings) -> dict[str, Column]:
    """Return the ``year`` and ``month`` of each row's block. January is month 0."""
    block = col(BLOCK)
    return {
        "year": (floor(block / 12) + settings.base_year).cast("int"),
        "month": pmod(block, lit(12)),
    }


def time_split(settings: Settings) -> Column:
    """Return the split for each row's block, or null for the earliest blocks, whose lags are incomplete."""
    block = col(BLOCK)
    return (
        when(block == settings.last_block, SCORING)
        .when(
            block.between(settings.first_validation_block, settings.last_block),
            VALIDATION,
        )
        .when(block.between(settings.first_train_block, settings.last_block), TRAIN)
    )
