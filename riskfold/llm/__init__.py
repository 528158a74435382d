"""Turn a raw text corpus into training data for language models.

All operators follow the same conventions. Input column names are passed as parameters. Operators that return their
input rows overwrite any column with the same name as an output column and pass all other columns through.
Ids may be null or duplicated: a row is identified by the combination of its id and text.
"""
