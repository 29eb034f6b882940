"""Model training and inference.

A *learner* implements ``fit(vectors, n_terms)`` and returns a *classifier*, which implements
``predict(vectors)``. Learners make many passes over their input, so it should be cached.
"""
