"""ML models on customer features: classification, k-NN, matrix factorisation and segmentation."""
