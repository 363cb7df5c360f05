"""Filter, deduplicate and tokenise raw text to prepare training data for language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Documents are rows with a ``text`` column and, for comparisons, an integer ``doc_id``.
- Texts are processed in full. Null text is treated as empty, and invalid UTF-8 is treated
  as U+FFFD. Task memory scales only with the longest individual text.
- Operators that add columns overwrite any with the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
