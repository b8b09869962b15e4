"""Operations that prepare text corpora for training language models.

Every operator is a function from DataFrames to a DataFrame and works on all
rows it is given.  ``queries`` applies the operators to whole tables with
production parameters.
"""
