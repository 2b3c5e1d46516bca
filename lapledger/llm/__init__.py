"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenization.

Operators take a DataFrame with a ``text`` column and, where documents are compared with each
other, an integer ``doc_id``. Those named ``with_*`` preserve all input rows and columns and add
their own. An added column replaces an input column of the same name; no other names can collide.
"""

from lapledger.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)
