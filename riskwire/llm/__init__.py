"""Operators for preparing large text corpora for language-model training.

Nothing outside this subpackage imports it.
"""

from riskwire.session import ship_with_tasks

ship_with_tasks()
