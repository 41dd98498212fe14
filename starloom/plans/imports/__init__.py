"""Back-office imports: customer and invoice files, workbooks, sequences, APIs and databases.

An import job stores its rows together with any rejected inputs, and logs the rejection reasons.
"""
