"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns, regardless of name, are passed through or ignored, and any that share a name with
  an output column are overwritten.

Nothing else in Candlewick depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
