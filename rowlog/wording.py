"""Message templates and constants shared by the log writers and parsers."""

# A row message consists of the identifier, this marker, the row kind and the fields in brackets.
ROW_MARKER = "-toString: "
FIELD_SEPARATOR = ", "
ENTRY_SEPARATOR = " -> "
NULL_TEXT = "null"

# A writer's startup notices, and the close notice that reports its counters.
OPEN_NOTICE = "writer {} is open"
RATE_NOTICE = "rate cap {}/s"
MUTE_NOTICE = "output muted"
CLOSE_NOTICE = "writer {} is closed: {}"

# The sink's log level, and all levels that can appear in a log file.
INFO = "INFO"
LOG_LEVELS = ("DEBUG", INFO, "WARN", "ERROR")
