"""Return-visit purchases: metrics, features and classifiers from nested e-commerce sessions."""
