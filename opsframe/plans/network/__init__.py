"""VPC analysis: flow logs, network ACL and security group rules, routes, address planning and reachability."""
