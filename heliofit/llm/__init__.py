"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text``
column. Unless documented otherwise:

- Every row is treated as a document, including duplicate rows and rows with null or duplicate ids.
- Null text is treated as empty, and text is never truncated.
- Other columns pass through. Output columns overwrite input columns of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
