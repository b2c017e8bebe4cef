"""A log sink, changelog operators and log monitoring jobs for PySpark."""

import sys

from pyspark import cloudpickle

from rowlog.options import SinkOptions
from rowlog.sink.catalog import bind_table, insert_into
from rowlog.sink.datasource import log_stream, register
from rowlog.sink.fanout import Route, write_fanout
from rowlog.sink.planned import observe_counters
from rowlog.sink.records import WriteReport
from rowlog.sink.write import LogSink, write_log
from rowlog.sources.log_folder import read_log, read_row_messages, read_writer_counters

__all__ = [
    "LogSink",
    "Route",
    "SinkOptions",
    "WriteReport",
    "bind_table",
    "insert_into",
    "log_stream",
    "observe_counters",
    "read_log",
    "read_row_messages",
    "read_writer_counters",
    "register",
    "write_fanout",
    "write_log",
]

# Pickle the package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
