"""DataFrame operators: marts, reports, grades, context, questions and the model."""
