"""jobsift: Spark jobs over captured job-board responses.

The package reads tables of captured search and detail responses from four
job boards (Indeed, LinkedIn, Glassdoor, Naukri), conforms them into one
posting schema, derives pay, places, dates, job types and contacts, removes
duplicates, and answers searches and reports over the resulting tables.

Every operator takes and returns DataFrames; nothing is fetched from the web.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python workers need not have this package installed: the code that runs
# inside Arrow UDFs (HTML reading) is shipped with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
