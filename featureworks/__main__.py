from featureworks.cli import main

raise SystemExit(main())
