"""Table operators: labelling, vector algebra, coordinate statistics and the SVM."""
