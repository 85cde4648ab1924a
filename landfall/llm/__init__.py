"""Preparing text, vectors and conversations for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies
them to the tables of a corpus folder. Intermediate tables that several steps
read are written once under the cluster's shared folder.
"""
