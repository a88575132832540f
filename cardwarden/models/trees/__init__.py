"""Decision tree training and scoring on Spark, shared by the boosted trees and the node-table forests."""
