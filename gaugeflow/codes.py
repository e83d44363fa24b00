"""Water-monitoring domain constants: codes, names and limits."""

# Parameter codes: what a series measures.
DISCHARGE = "00060"
TEMPERATURE_CELSIUS = "00010"
TEMPERATURE_FAHRENHEIT = "00011"
TEMPERATURES = (TEMPERATURE_CELSIUS, TEMPERATURE_FAHRENHEIT)

# Statistic codes: how measurements were aggregated into a daily value.
DAILY_MAXIMUM = "00001"
DAILY_MINIMUM = "00002"
DAILY_MEAN = "00003"

# Physically plausible (min, max) range for each parameter, in its own unit.
PLAUSIBLE_RANGES = {
    DISCHARGE: (0.0, float("inf")),
    TEMPERATURE_CELSIUS: (-5.0, 45.0),
    TEMPERATURE_FAHRENHEIT: (23.0, 113.0),
}

# Values whose range is below this tolerance are treated as constant.
CONSTANT_RANGE_TOLERANCE = 1e-9

# Names of the parameters plotted on a chart's primary and secondary axes.
CHART_PARAMETERS = ("Discharge", "Temperature, water")

# Substring removed from site names in the report.
STATE_TAG = ", NM"

# Names of the service's collections.
SITES = "monitoring-locations"
PARAMETER_CODES = "parameter-codes"
STATISTIC_CODES = "statistic-codes"
DAILY = "daily"

# The property that holds the label in each code collection.
CODE_LABEL_COLUMNS = {
    PARAMETER_CODES: "parameter_name",
    STATISTIC_CODES: "statistic_description",
}

# Download lookback window in days, and number of sites per request.
TRAILING_DAYS = 90
BATCH_SIZE = 25
