"""Operators for preparing language-model training data at corpus scale.

Every operator reads only the columns it is told to, so further columns of the input,
whatever their names, neither disturb it nor reach its result. Each module's ``*_table``
function runs its operator with production parameters over one folder of tables.
"""
