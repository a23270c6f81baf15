"""Python code that runs inside Spark tasks, for operations with no Spark built-in.

These modules import nothing else from the package and are pickled by value, so the package does
not need to be installed on executors.
"""

from pyspark import cloudpickle

from tillhouse.tasks import feed_client, file_writer, tastes

cloudpickle.register_pickle_by_value(feed_client)
cloudpickle.register_pickle_by_value(file_writer)
cloudpickle.register_pickle_by_value(tastes)
