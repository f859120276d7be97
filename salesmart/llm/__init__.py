"""Operators that turn a large text corpus into training data for language models.

The rest of the library does not depend on this package.
"""

from salesmart.session import register_module_by_value
from salesmart.sources import files, task_files

register_module_by_value(__name__)
register_module_by_value(files.__name__)
register_module_by_value(task_files.__name__)
