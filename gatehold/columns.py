"""Column names shared across the library."""

# Flight record fields, in CSV column order.
FLIGHT_FIELDS = tuple("""
    flight_year flight_month day_of_month day_of_week
    actual_dep_time dep_time actual_arr_time arr_time
    carrier flight_num tail_num
    actual_elapsed planned_elapsed air_time arr_delay dep_delay
    origin dest distance taxi_in taxi_out
    cancelled cancellation_code diverted
    carrier_delay weather_delay traffic_delay security_delay aircraft_delay
    """.split())
FLIGHT_INTEGER_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "dep_time",
)
FLIGHT_DOUBLE_FIELDS = ("dep_delay", "distance")
STUDY_FLIGHT_FIELDS = (
    *FLIGHT_INTEGER_FIELDS,
    "dep_delay",
    "origin",
    "distance",
    "cancelled",
)

# Average wind speed, precipitation, snowfall, maximum and minimum temperature.
WEATHER_MEASURES = ("awnd", "prcp", "snow", "tmax", "tmin")
STUDY_WEATHER_FIELDS = ("date_key", *WEATHER_MEASURES, "airport")
# Weather report fields, in CSV column order.
WEATHER_FIELDS = ("station", "station_name", *STUDY_WEATHER_FIELDS)

# Saved models reference features by their index in these tuples, so the order must not change.
FLIGHT_FEATURES = (
    "flight_month",
    "day_of_month",
    "day_of_week",
    "dep_hour",
    "distance",
    "days_to_holiday",
)
ALL_FEATURES = (*FLIGHT_FEATURES, *WEATHER_MEASURES)
FEATURE_SETS = {"flight": FLIGHT_FEATURES, "weather": ALL_FEATURES}
