"""Names shared by every job: grid keys, indicator lists and the class palette."""

from __future__ import annotations

# A grid row is identified by its week or month and its cell centre.
KEY = ["time", "lat", "lon"]
CELL = ["lat", "lon"]

# A whole number made from the cell's coordinates. Rows spread by it stay where they are when they are then
# grouped by it and the cell; coordinates alone, being floating-point numbers, would be shuffled again.
CELL_ID = "cell_id"

# Monthly SPEI indicators, delivered as array chunks.
SPEI_VARS = ["SPEI3", "SPEI6", "SPEI9", "SPEI12", "SPEI24"]

# Monthly observed indicators: precipitation, soil moisture and runoff indices.
OBS_VARS = [
    "SPI6", "SPI9", "SPI12", "SPI24",
    "SMP1", "SMP3", "SMP6", "SMP9", "SMP12",
    "SRI3", "SRI6", "SRI9", "SRI12",
]

# All 18 indicators, in the column order of the weekly feature table.
INDICATORS = SPEI_VARS + OBS_VARS

# The 17 percentile features of the drought-class model, in the model's order;
# the model also uses LTD and the key as features.
USDM_MODEL_INDICATORS = [
    "SPEI9", "SPEI12", "SMP3", "SPEI6", "SPI12", "SPI9", "SMP6", "SRI6", "SMP1",
    "SPI6", "SRI9", "SRI3", "SPEI3", "SMP9", "SPEI24", "SRI12", "SPI24",
]

# The nine percentile features of the long-term drought model, in its order.
LTD_MODEL_INDICATORS = [
    "SPEI12", "SPEI24", "SMP9", "SRI12", "SMP6", "SMP12", "SPI12", "SPEI9", "SRI9",
]

# Missing-value sentinel of the observed indicator files.
SENTINEL = -999.0

# Drought Monitor categories D0..D4 for classes 0..4 and their map colours;
# any other class is drawn grey.
SEVERITY_CATEGORIES = ["D0", "D1", "D2", "D3", "D4"]
SEVERITY_COLORS = ["#FFFFB2", "#FECC5C", "#FD8D3C", "#F03B20", "#BD0026"]
OTHER_CLASS_COLOR = "#E1E1E1"

# Map extent of the conterminous U.S. (degrees, west negative).
CONUS_EXTENT = {"west": -125.0, "east": -66.0, "south": 24.0, "north": 50.0}

# Half the 1/16-degree grid spacing: the cell half-width used for an axis
# that has a single centre.
DEFAULT_HALF_CELL = 0.03125

# Default date of the single-week map.
DEFAULT_MAP_DATE = "2017-08-29"

# Month read from the array files when none is chosen.
DEFAULT_MONTH = "2017-08-01"
