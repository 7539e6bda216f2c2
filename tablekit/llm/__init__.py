"""Operators that prepare text for training language models.

Filtering, duplicate removal, extraction, scoring, tokenizing and packing of web-scale
text, each as a function of DataFrames.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Worker functions travel with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
