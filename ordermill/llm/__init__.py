"""Training corpus preparation for language models. Nothing else in the library imports this.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null id is treated as a regular id.
- Extra columns never affect a result. An operator that adds columns overwrites those of the same
  name and passes the rest through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
