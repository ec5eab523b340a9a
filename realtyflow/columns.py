"""Column names shared by the silver tables and the reports."""

from pyspark.sql import types as T

#: Position columns of every geolocated table.
COORDINATES = ["longitude", "latitude"]

#: The five columns of a silver listing (a home for sale).
LISTING_COLUMNS = ["longitude", "latitude", "Rooms", "Bedrooms", "price"]

#: The seven numeric measures of an area row.
AREA_MEASURES = [
    "longitude",
    "latitude",
    "total_rooms",
    "total_bedrooms",
    "population",
    "median_income",
    "median_house_value",
]

#: The eight columns of an area row, in file order.
AREA_COLUMNS = AREA_MEASURES + ["ocean_proximity"]

#: Grid cell columns added by grid placement.
CELL_ID = "district_number"
CELL_LAT = "district_plt_lat"
CELL_LON = "district_plt_lon"

SILVER_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("Rooms", T.IntegerType()),
        T.StructField("Bedrooms", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

SILVER_LISTINGS_FLOAT_SCHEMA = T.StructType(
    [f if f.name != "price" else T.StructField("price", T.FloatType()) for f in SILVER_LISTINGS_SCHEMA.fields]
)

SILVER_AREAS_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in AREA_MEASURES]
    + [T.StructField("ocean_proximity", T.StringType())]
)
